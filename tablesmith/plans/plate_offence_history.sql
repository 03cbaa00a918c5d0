-- Each plate's offences numbered by day, load time and severity, with the days since the one before.
SELECT patente, row_number() OVER w AS seq, fecha, gravedad, cargado,
       CAST(fecha - lag(fecha) OVER w AS INTEGER) AS gap_days
FROM (SELECT rtrim(patente, ' ') AS patente, fecha, gravedad, cargado FROM infraccion WHERE patente IS NOT NULL) AS o
WINDOW w AS (PARTITION BY patente ORDER BY fecha, cargado, gravedad NULLS FIRST)
