-- As many national IDs from 20000000 as the stored people have positive ones.
SELECT CAST(unnest(range(20000000, 20000000 + n)) AS BIGINT) AS id
FROM (SELECT count(*) AS n FROM persona WHERE dni > 0) AS r
