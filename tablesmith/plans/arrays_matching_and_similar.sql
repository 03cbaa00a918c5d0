-- Word arrays matching 'response' on their literal rendering and holding an element similar to 'response'.
WITH rendered AS (
    SELECT id, '{' || array_to_string(list_transform(array_column, lambda x:
               CASE WHEN x IS NULL THEN 'NULL'
                    WHEN x = '' OR lower(x) = 'null' OR regexp_matches(x, '[\s\x0B,{}"\\]')
                    THEN '"' || replace(replace(x, '\', '\\'), '"', '\"') || '"'
                    ELSE x END), ',') || '}' AS t
    FROM testgin WHERE array_column IS NOT NULL
), elements AS (
    SELECT id, unnest(array_column) AS x FROM testgin
), grams AS (
    SELECT id, list_distinct(flatten(list_transform(regexp_extract_all(lower(x), '[\p{L}\p{Nd}]+'),
               lambda w: list_transform(range(1, length(w) + 2), lambda i: substr('  ' || w || ' ', i, 3)))))
           AS g
    FROM elements WHERE x IS NOT NULL
), term AS (
    SELECT list_distinct(flatten(list_transform(regexp_extract_all(lower('response'), '[\p{L}\p{Nd}]+'),
               lambda w: list_transform(range(1, length(w) + 2), lambda i: substr('  ' || w || ' ', i, 3)))))
           AS tg
), scored AS (
    SELECT id, len(list_intersect(g, tg)) AS inter, len(g) + len(tg) - len(list_intersect(g, tg)) AS uni
    FROM grams, term
)
SELECT s.id, max(s.inter / s.uni) AS similarity FROM scored AS s
WHERE s.uni > 0 AND 10 * s.inter >= 3 * s.uni
  AND s.id IN (SELECT id FROM rendered WHERE regexp_matches(t, '(?s)response'))
GROUP BY s.id
