-- The dictionary size attached to every word-array row.
SELECT id, (SELECT count(*) FROM word_list WHERE NOT regexp_full_match(word, '[\s\x0B]*')) AS dictionary_size
FROM testgin
