-- Every pair of a daily point and a number from 1, as many of each as the grid has.
SELECT t.ts, n.n
FROM (SELECT unnest(generate_series(first, first + to_days(CAST(d - 1 AS INTEGER)), INTERVAL 1 DAY)) AS ts
      FROM (SELECT min(datein) AS first, count(DISTINCT epoch_us(datein) // 86400000000) AS d FROM randtableii) AS g) AS t,
     (SELECT CAST(unnest(range(1, count(DISTINCT anumber) + 1)) AS BIGINT) AS n FROM randtableii) AS n
