-- A severity label per plate, rounded draw over GRAVE, MEDIO, LEVE (seed 42, stream patentes.label).
SELECT patente, ['GRAVE', 'MEDIO', 'LEVE'][1 + CAST(floor(u * 2 + 0.5) AS BIGINT)] AS label
FROM (SELECT patente, CAST(('0x' || substr(md5('42|patentes.label|' || patente), 1, 13)) AS BIGINT)
                      / 4503599627370496.0 AS u FROM patentes) AS d
