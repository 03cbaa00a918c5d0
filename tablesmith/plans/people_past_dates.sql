-- A date 6000..11000 days (rounded draw) before 2026-06-30 per person (seed 42, stream persona.d).
SELECT dni, DATE '2026-06-30' - CAST(6000 + floor(u * 5000 + 0.5) AS INTEGER) AS d
FROM (SELECT dni, CAST(('0x' || substr(md5('42|persona.d|' || CAST(dni AS VARCHAR)), 1, 13)) AS BIGINT)
                  / 4503599627370496.0 AS u FROM persona) AS x
