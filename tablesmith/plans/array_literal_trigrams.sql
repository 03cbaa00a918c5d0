-- Distinct (trigram, id) windows of each lower-cased array literal.
WITH rendered AS (
    SELECT id, lower('{' || array_to_string(list_transform(array_column, lambda x:
               CASE WHEN x IS NULL THEN 'NULL'
                    WHEN x = '' OR lower(x) = 'null' OR regexp_matches(x, '[\s\x0B,{}"\\]')
                    THEN '"' || replace(replace(x, '\', '\\'), '"', '\"') || '"'
                    ELSE x END), ',') || '}') AS t
    FROM testgin WHERE array_column IS NOT NULL
), positions AS (
    SELECT id, t, unnest(range(1, length(t) - 1)) AS i FROM rendered WHERE length(t) >= 3
)
SELECT DISTINCT substr(t, i, 3) AS trigram, id FROM positions
