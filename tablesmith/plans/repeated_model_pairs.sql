-- Maker and model pairs held by more than one model row.
SELECT rtrim(id_emp, ' ') AS id_emp, modelo, count(*) AS copies
FROM coche GROUP BY 1, 2 HAVING count(*) > 1
