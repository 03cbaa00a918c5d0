-- 70 distinct stored people with the smallest seeded draws, listed 0..100 days before 2026-06-30.
WITH sampled AS (
    SELECT dni FROM (SELECT DISTINCT dni FROM persona WHERE dni IS NOT NULL) AS d
    ORDER BY CAST(('0x' || substr(md5('42|veraz.sample|' || CAST(dni AS VARCHAR)), 1, 13)) AS BIGINT), dni
    LIMIT 70
)
SELECT dni,
       DATE '2026-06-30' - CAST(floor(CAST(('0x' || substr(md5('42|veraz.desde|' || CAST(dni AS VARCHAR)), 1, 13)) AS BIGINT)
                                      / 4503599627370496.0 * 100 + 0.5) AS INTEGER) AS desde,
       CAST(NULL AS VARCHAR) AS descripcion
FROM sampled
