-- Offence rows per day and severity, split into on-time and late (loaded 30+ days after the day).
SELECT fecha, gravedad,
       CAST(count(*) FILTER (WHERE epoch_us(cargado) - epoch_us(CAST(fecha AS TIMESTAMP)) < 30 * CAST(86400000000 AS BIGINT))
            AS BIGINT) AS offences,
       CAST(count(*) FILTER (WHERE epoch_us(cargado) - epoch_us(CAST(fecha AS TIMESTAMP)) >= 30 * CAST(86400000000 AS BIGINT))
            AS BIGINT) AS late
FROM infraccion GROUP BY fecha, gravedad
