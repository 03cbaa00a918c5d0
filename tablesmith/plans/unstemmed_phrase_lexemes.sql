-- Unstemmed lexemes of each phrase: letter-or-digit tokens, lower-cased, English stop words
-- dropped, with 1-based token positions (stop words keep their numbers).
WITH toks AS (
    SELECT id,
           unnest(regexp_extract_all(description, '[\p{L}\p{Nd}]+')) AS tok,
           unnest(range(1, len(regexp_extract_all(description, '[\p{L}\p{Nd}]+')) + 1)) AS pos
    FROM randomtable WHERE description IS NOT NULL
)
SELECT id, lower(tok) AS lexeme, list_sort(list(CAST(pos AS INTEGER))) AS positions
FROM toks
WHERE lower(tok) NOT IN ('i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now')
GROUP BY id, lower(tok)
