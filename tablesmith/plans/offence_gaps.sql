-- Each offence with a plate, with the previous offence day of the same trimmed plate and the gap in days.
SELECT patente, fecha, gravedad, cargado, prev_fecha, CAST(fecha - prev_fecha AS INTEGER) AS gap_days
FROM (
    SELECT patente, fecha, gravedad, cargado,
           lag(fecha) OVER (PARTITION BY rtrim(patente, ' ')
                            ORDER BY fecha, cargado, gravedad ASC NULLS FIRST, patente) AS prev_fecha
    FROM infraccion WHERE patente IS NOT NULL
) AS h
