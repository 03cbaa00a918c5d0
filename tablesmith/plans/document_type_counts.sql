-- Identity documents per type label with the label's declared rank (0 unknown).
SELECT tipo,
       CAST(CASE WHEN tipo IS NULL THEN NULL WHEN tipo = 'DNI' THEN 1 WHEN tipo = 'Pasaporte' THEN 2
                 WHEN tipo = 'LC' THEN 3 WHEN tipo = 'LE' THEN 4 WHEN tipo = 'Cedula' THEN 5 ELSE 0 END
            AS INTEGER) AS type_rank,
       count(*) AS row_count
FROM (SELECT documento.tipo AS tipo FROM documento) AS d
GROUP BY tipo
