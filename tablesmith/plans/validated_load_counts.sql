-- Rows read, clean and rejected per registry table under the declared rules (as of 2026-06-30);
-- every copy of a repeated primary or unique key is rejected.
WITH persona_checked AS (
    SELECT coalesce(dni IS NULL OR dni <= 0, false)
        OR nombre IS NULL OR apellido IS NULL
        OR coalesce(sexo IS NOT NULL AND NOT (length(rtrim(sexo, ' ')) <= 1
                                             AND upper(rtrim(sexo, ' ')) IN ('F', 'M', 'I')), false)
        OR coalesce(fecha_nac >= DATE '2026-06-30', false)
        OR coalesce(dni IS NOT NULL AND count(*) OVER (PARTITION BY dni) > 1, false) AS bad
    FROM persona
), empresas_checked AS (
    SELECT coalesce(length(rtrim(id_emp, ' ')) > 4, false)
        OR coalesce(id_emp IS NOT NULL AND count(*) OVER (PARTITION BY rtrim(id_emp, ' ')) > 1, false) AS bad
    FROM empresas
), coche_checked AS (
    SELECT coalesce(length(rtrim(id_emp, ' ')) > 4, false)
        OR coalesce(id_coche IS NOT NULL AND count(*) OVER (PARTITION BY id_coche) > 1, false) AS bad
    FROM coche
), patentes_checked AS (
    SELECT patente IS NULL
        OR coalesce(length(rtrim(patente, ' ')) > 6, false)
        OR coalesce(region NOT IN ('EXT', 'NAC'), false)
        OR coalesce(dni <= 0, false)
        OR coalesce(patente IS NOT NULL AND count(*) OVER (PARTITION BY rtrim(patente, ' ')) > 1, false) AS bad
    FROM patentes
), infraccion_checked AS (
    SELECT coalesce(length(rtrim(patente, ' ')) > 6, false)
        OR coalesce(gravedad NOT IN ('GRAVE', 'MEDIO', 'LEVE'), false) AS bad
    FROM infraccion
), veraz_checked AS (
    SELECT coalesce(dni <= 0, false)
        OR coalesce(dni IS NOT NULL AND count(*) OVER (PARTITION BY dni) > 1, false) AS bad
    FROM veraz
), all_checked AS (
    SELECT 'persona' AS table_name, bad FROM persona_checked
    UNION ALL SELECT 'empresas', bad FROM empresas_checked
    UNION ALL SELECT 'coche', bad FROM coche_checked
    UNION ALL SELECT 'patentes', bad FROM patentes_checked
    UNION ALL SELECT 'infraccion', bad FROM infraccion_checked
    UNION ALL SELECT 'veraz', bad FROM veraz_checked
)
SELECT table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT bad) AS rows_clean,
       count(*) FILTER (WHERE bad) AS rows_rejected
FROM all_checked GROUP BY table_name
