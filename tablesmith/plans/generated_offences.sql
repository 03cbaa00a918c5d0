-- One offence for each of 30 distinct stored plates with the smallest seeded draws.
WITH sampled AS (
    SELECT patente FROM (SELECT DISTINCT patente FROM patentes WHERE patente IS NOT NULL) AS d
    ORDER BY CAST(('0x' || substr(md5('42|infraccion.sample|' || patente), 1, 13)) AS BIGINT), patente
    LIMIT 30
)
SELECT patente,
       DATE '2026-06-30' - CAST(floor(CAST(('0x' || substr(md5('42|infraccion.fecha|' || patente), 1, 13)) AS BIGINT)
                                      / 4503599627370496.0 * 100 + 0.5) AS INTEGER) AS fecha,
       ['GRAVE', 'MEDIO', 'LEVE'][1 + CAST(floor(CAST(('0x' || substr(md5('42|infraccion.gravedad|' || patente), 1, 13))
                                                     AS BIGINT) / 4503599627370496.0 * 2 + 0.5) AS BIGINT)] AS gravedad
FROM sampled
