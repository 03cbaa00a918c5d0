-- Daily points from the grid's first timestamp, as many as the grid has days.
SELECT unnest(generate_series(first, first + to_days(CAST(n - 1 AS INTEGER)), INTERVAL 1 DAY)) AS ts
FROM (SELECT min(datein) AS first, count(DISTINCT epoch_us(datein) // 86400000000) AS n FROM randtableii) AS g
