-- Key values breaking the registry's primary keys (repeated or NULL) and unique key (repeated).
SELECT 'persona' AS table_name, key_value, row_count FROM (
    SELECT CAST(dni AS VARCHAR) AS key_value, count(*) AS row_count FROM persona GROUP BY 1) AS k
WHERE row_count > 1 OR key_value IS NULL
UNION ALL
SELECT 'empresas', key_value, row_count FROM (
    SELECT rtrim(id_emp, ' ') AS key_value, count(*) AS row_count FROM empresas GROUP BY 1) AS k
WHERE row_count > 1 OR key_value IS NULL
UNION ALL
SELECT 'coche', key_value, row_count FROM (
    SELECT CAST(id_coche AS VARCHAR) AS key_value, count(*) AS row_count FROM coche GROUP BY 1) AS k
WHERE row_count > 1 OR key_value IS NULL
UNION ALL
SELECT 'patentes', key_value, row_count FROM (
    SELECT rtrim(patente, ' ') AS key_value, count(*) AS row_count FROM patentes GROUP BY 1) AS k
WHERE row_count > 1 OR key_value IS NULL
UNION ALL
SELECT 'veraz', key_value, row_count FROM (
    SELECT CAST(dni AS VARCHAR) AS key_value, count(*) AS row_count FROM veraz GROUP BY 1) AS k
WHERE row_count > 1 AND key_value IS NOT NULL
