-- A model key per plate, uniform over the distinct model keys numbered in key order (seed 42).
WITH models AS (
    SELECT id_coche, row_number() OVER (ORDER BY id_coche) AS k, count(*) OVER () AS m
    FROM (SELECT DISTINCT id_coche FROM coche WHERE id_coche IS NOT NULL) AS d
), drawn AS (
    SELECT patente, 1 + CAST(floor(CAST(('0x' || substr(md5('42|patentes.id_coche|' || patente), 1, 13)) AS BIGINT)
                                   / 4503599627370496.0 * (SELECT count(DISTINCT id_coche) FROM coche)) AS BIGINT) AS k
    FROM patentes
)
SELECT d.patente, m.id_coche FROM drawn AS d LEFT JOIN models AS m ON d.k = m.k
