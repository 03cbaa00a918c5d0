-- The most similar issued plate for every offence plate that was never issued, comparing all pairs.
WITH unknown AS (
    SELECT rtrim(patente, ' ') AS patente, count(*) AS offences FROM infraccion
    WHERE patente IS NOT NULL AND rtrim(patente, ' ') NOT IN (SELECT rtrim(patente, ' ') FROM patentes WHERE patente IS NOT NULL)
    GROUP BY 1
), texts AS (
    SELECT patente FROM unknown UNION SELECT rtrim(patente, ' ') FROM patentes WHERE patente IS NOT NULL
), grams AS (
    SELECT patente, list_distinct(flatten(list_transform(regexp_extract_all(lower(patente), '[\p{L}\p{Nd}]+'),
               lambda w: list_transform(range(1, length(w) + 2), lambda i: substr('  ' || w || ' ', i, 3))))) AS g
    FROM texts
), scored AS (
    SELECT u.patente, o.patente AS suggestion, len(list_intersect(a.g, o.g)) AS inter, len(a.g) + len(o.g) - len(list_intersect(a.g, o.g)) AS uni
    FROM unknown u JOIN grams a ON a.patente = u.patente
    JOIN grams o ON o.patente IN (SELECT rtrim(patente, ' ') FROM patentes) AND list_has_any(a.g, o.g)
), best AS (
    SELECT patente, suggestion, inter / uni AS similarity FROM scored WHERE 10 * inter >= 3 * uni
    QUALIFY rank() OVER (PARTITION BY patente ORDER BY inter / uni DESC) = 1
)
SELECT u.patente, any_value(u.offences) AS offences, min(b.suggestion) AS suggestion, any_value(b.similarity) AS similarity, count(b.suggestion) AS ties
FROM unknown u LEFT JOIN best b ON b.patente = u.patente GROUP BY u.patente
