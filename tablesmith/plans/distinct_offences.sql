-- Distinct offence rows (NULL equal to NULL) with their number of copies.
SELECT patente, fecha, gravedad, cargado, count(*) AS copies
FROM infraccion GROUP BY patente, fecha, gravedad, cargado
