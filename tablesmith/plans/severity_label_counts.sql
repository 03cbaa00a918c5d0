-- Offence rows per severity label with the label's declared rank (0 unknown).
SELECT gravedad,
       CAST(CASE WHEN gravedad IS NULL THEN NULL WHEN gravedad = 'GRAVE' THEN 1 WHEN gravedad = 'MEDIO' THEN 2
                 WHEN gravedad = 'LEVE' THEN 3 ELSE 0 END AS INTEGER) AS severity_rank,
       count(*) AS row_count
FROM infraccion
GROUP BY gravedad
