-- Each owner's plates sorted by code point, with their number.
SELECT dni, list_sort(list(patente)) AS plates, CAST(count(*) AS BIGINT) AS plate_count
FROM patentes WHERE dni IS NOT NULL GROUP BY dni
