-- The 100 plates with most offences, ties by plate code.
SELECT patente, offences, CAST(row_number() OVER (ORDER BY offences DESC, patente ASC) AS INTEGER) AS plate_rank
FROM (SELECT rtrim(patente, ' ') AS patente, count(*) AS offences
      FROM infraccion WHERE patente IS NOT NULL GROUP BY 1) AS c
ORDER BY plate_rank
LIMIT 100
