-- Identity-document rows breaking the composite primary key, with the reason.
WITH k AS (
    SELECT documento IS NULL AS key_is_null, documento.tipo AS tipo, documento.num AS num, dni FROM documento
), rep AS (
    SELECT tipo, num FROM k WHERE tipo IS NOT NULL AND num IS NOT NULL GROUP BY tipo, num HAVING count(*) > 1
)
SELECT k.tipo, k.num, k.dni, CASE WHEN k.key_is_null THEN 'null_key' ELSE 'repeated_key' END AS reason
FROM k LEFT JOIN rep AS r ON k.tipo = r.tipo AND k.num = r.num
WHERE k.key_is_null OR r.tipo IS NOT NULL
