-- How many rendered arrays contain each dictionary word, ignoring case.
WITH rendered AS (
    SELECT lower('{' || array_to_string(list_transform(array_column, lambda x:
               CASE WHEN x IS NULL THEN 'NULL'
                    WHEN x = '' OR lower(x) = 'null' OR regexp_matches(x, '[\s\x0B,{}"\\]')
                    THEN '"' || replace(replace(x, '\', '\\'), '"', '\"') || '"'
                    ELSE x END), ',') || '}') AS t
    FROM testgin WHERE array_column IS NOT NULL
), needles AS (
    SELECT DISTINCT lower(word) AS needle FROM word_list WHERE NOT regexp_full_match(word, '[ \t\n\r\x0B\f]*')
)
SELECT needle, (SELECT count(*) FROM rendered WHERE contains(t, needle)) AS arrays FROM needles
