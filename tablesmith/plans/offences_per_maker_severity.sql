-- Offences per maker (resolved through plate and model; NULL unless exactly one) and severity.
WITH plate_maker AS (
    SELECT rtrim(p.patente, ' ') AS k,
           CASE WHEN count(DISTINCT e.id_emp) = 1 THEN max(e.id_emp) END AS id_emp
    FROM patentes AS p
    LEFT JOIN coche AS c ON p.id_coche = c.id_coche
    LEFT JOIN empresas AS e ON rtrim(c.id_emp, ' ') = rtrim(e.id_emp, ' ')
    WHERE p.patente IS NOT NULL
    GROUP BY 1
)
SELECT pm.id_emp, i.gravedad, CAST(count(*) AS BIGINT) AS offences
FROM infraccion AS i LEFT JOIN plate_maker AS pm ON rtrim(i.patente, ' ') = pm.k
GROUP BY 1, 2
