-- An owner key uniform in 10000000..10699999 per plate (seed 42, stream patentes.owner).
SELECT patente, CAST(10000000 + floor(u * 700000) AS BIGINT) AS owner
FROM (SELECT patente, CAST(('0x' || substr(md5('42|patentes.owner|' || patente), 1, 13)) AS BIGINT)
                      / 4503599627370496.0 AS u FROM patentes) AS d
