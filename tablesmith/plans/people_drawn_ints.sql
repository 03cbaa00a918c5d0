-- An integer in 0..1000 per person, rounded draw keyed by dni (seed 42, stream persona.drawn).
SELECT dni, CAST(floor(u * 1000 + 0.5) AS BIGINT) AS drawn
FROM (SELECT dni, CAST(('0x' || substr(md5('42|persona.drawn|' || CAST(dni AS VARCHAR)), 1, 13)) AS BIGINT)
                  / 4503599627370496.0 AS u FROM persona) AS d
