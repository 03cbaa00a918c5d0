-- Offences by the owner's age band (10 years) on the offence day, and severity.
WITH per_plate_day AS (
    SELECT rtrim(patente, ' ') AS k, fecha, gravedad, count(*) AS n FROM infraccion GROUP BY 1, 2, 3
), owners AS (
    SELECT rtrim(patente, ' ') AS k, CASE WHEN count(DISTINCT dni) = 1 THEN max(dni) END AS dni
    FROM patentes WHERE rtrim(patente, ' ') IS NOT NULL GROUP BY 1
), births AS (
    SELECT dni, CASE WHEN count(DISTINCT fecha_nac) = 1 THEN max(fecha_nac) END AS fecha_nac
    FROM persona WHERE dni IS NOT NULL GROUP BY dni
), aged AS (
    SELECT p.gravedad, p.n,
           year(p.fecha) - year(b.fecha_nac)
           - CASE WHEN month(p.fecha) < month(b.fecha_nac)
                    OR (month(p.fecha) = month(b.fecha_nac) AND day(p.fecha) < day(b.fecha_nac)) THEN 1 ELSE 0 END
             AS age
    FROM per_plate_day AS p LEFT JOIN owners AS o ON p.k = o.k LEFT JOIN births AS b ON o.dni = b.dni
)
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, gravedad, CAST(sum(n) AS BIGINT) AS offences
FROM aged GROUP BY 1, 2
