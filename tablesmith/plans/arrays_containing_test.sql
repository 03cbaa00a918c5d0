-- Word arrays whose literal rendering contains 'test', ignoring case.
WITH rendered AS (
    SELECT id, '{' || array_to_string(list_transform(array_column, lambda x:
               CASE WHEN x IS NULL THEN 'NULL'
                    WHEN x = '' OR lower(x) = 'null' OR regexp_matches(x, '[\s\x0B,{}"\\]')
                    THEN '"' || replace(replace(x, '\', '\\'), '"', '\"') || '"'
                    ELSE x END), ',') || '}' AS t
    FROM testgin WHERE array_column IS NOT NULL
)
SELECT id FROM rendered WHERE contains(lower(t), 'test')
