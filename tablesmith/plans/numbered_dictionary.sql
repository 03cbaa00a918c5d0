-- Non-blank lines of the word file, numbered 1.. by line number.
SELECT CAST(row_number() OVER (ORDER BY line_no) AS BIGINT) AS pos, word
FROM word_list
WHERE NOT regexp_full_match(word, '[\s\x0B]*')
