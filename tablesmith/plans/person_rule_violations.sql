-- People rows breaking a declared column rule, with all broken rule names in order.
SELECT dni, rules
FROM (
    SELECT dni, list_filter([
        CASE WHEN dni <= 0 THEN 'dni_positive' END,
        CASE WHEN nombre IS NULL THEN 'nombre_not_null' END,
        CASE WHEN apellido IS NULL THEN 'apellido_not_null' END,
        CASE WHEN sexo IS NOT NULL
              AND NOT (length(rtrim(sexo, ' ')) <= 1 AND upper(rtrim(sexo, ' ')) IN ('F', 'M', 'I'))
             THEN 'sexo_in_set' END,
        CASE WHEN fecha_nac >= DATE '2026-06-30' THEN 'fecha_nac_past' END
    ], lambda x: x IS NOT NULL) AS rules
    FROM persona
) AS checked
WHERE len(rules) > 0
