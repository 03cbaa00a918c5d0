-- Word arrays rendered as blank-joined words and as brace-delimited array literals.
SELECT id,
       CASE WHEN array_column IS NOT NULL
            THEN array_to_string(list_filter(array_column, lambda x: x IS NOT NULL), ' ') END AS joined,
       CASE WHEN array_column IS NOT NULL
            THEN '{' || array_to_string(list_transform(array_column, lambda x:
                     CASE WHEN x IS NULL THEN 'NULL'
                          WHEN x = '' OR lower(x) = 'null' OR regexp_matches(x, '[\s\x0B,{}"\\]')
                          THEN '"' || replace(replace(x, '\', '\\'), '"', '\"') || '"'
                          ELSE x END), ',') || '}' END AS literal
FROM testgin
