-- Word arrays holding an element trigram-similar (>= 0.3) to 'response', with the best similarity.
WITH elements AS (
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
SELECT id, max(inter / uni) AS similarity FROM scored
WHERE uni > 0 AND 10 * inter >= 3 * uni
GROUP BY id
