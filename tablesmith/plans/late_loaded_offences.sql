-- Offences loaded 30 or more days after midnight UTC of their day, with the whole-day delay.
SELECT patente, fecha, gravedad, cargado,
       CAST(floor((epoch_us(cargado) - epoch_us(CAST(fecha AS TIMESTAMP))) / 86400000000) AS INTEGER) AS delay_days
FROM infraccion
WHERE epoch_us(cargado) - epoch_us(CAST(fecha AS TIMESTAMP)) >= 30 * CAST(86400000000 AS BIGINT)
