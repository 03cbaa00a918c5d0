-- 1000 distinct owners with the smallest seeded draws (seed 42, stream owners.sample).
SELECT dni FROM (SELECT DISTINCT dni FROM patentes WHERE dni IS NOT NULL) AS d
ORDER BY CAST(('0x' || substr(md5('42|owners.sample|' || CAST(dni AS VARCHAR)), 1, 13)) AS BIGINT), dni
LIMIT 1000
