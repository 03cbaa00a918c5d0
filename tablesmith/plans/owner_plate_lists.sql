-- Each owner's plates sorted by code point and joined by commas.
SELECT dni, array_to_string(list_sort(list(patente)), ',') AS plate_list
FROM patentes WHERE dni IS NOT NULL GROUP BY dni
