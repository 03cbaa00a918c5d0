-- An amount in 0.00..10000.00 per person keyed by dni (seed 42, stream persona.amount).
SELECT dni, CAST(round(u * 10000.0, 2) AS DECIMAL(8, 2)) AS amount
FROM (SELECT dni, CAST(('0x' || substr(md5('42|persona.amount|' || CAST(dni AS VARCHAR)), 1, 13)) AS BIGINT)
                  / 4503599627370496.0 AS u FROM persona) AS d
