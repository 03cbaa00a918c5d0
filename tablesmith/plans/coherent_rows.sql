-- The valid rows of each registry table, and which of them stay when every reference is enforced.
WITH persona_clean AS (
    SELECT * FROM persona QUALIFY NOT (coalesce(dni IS NULL OR dni <= 0, false)
        OR nombre IS NULL OR apellido IS NULL
        OR coalesce(sexo IS NOT NULL AND NOT (length(rtrim(sexo, ' ')) <= 1
                                             AND upper(rtrim(sexo, ' ')) IN ('F', 'M', 'I')), false)
        OR coalesce(fecha_nac >= DATE '2026-06-30', false)
        OR coalesce(dni IS NOT NULL AND count(*) OVER (PARTITION BY dni) > 1, false))
), empresas_clean AS (
    SELECT * FROM empresas QUALIFY NOT (coalesce(length(rtrim(id_emp, ' ')) > 4, false)
        OR coalesce(id_emp IS NOT NULL AND count(*) OVER (PARTITION BY rtrim(id_emp, ' ')) > 1, false))
), coche_clean AS (
    SELECT * FROM coche QUALIFY NOT (coalesce(length(rtrim(id_emp, ' ')) > 4, false)
        OR coalesce(id_coche IS NOT NULL AND count(*) OVER (PARTITION BY id_coche) > 1, false))
), patentes_clean AS (
    SELECT * FROM patentes QUALIFY NOT (patente IS NULL
        OR coalesce(length(rtrim(patente, ' ')) > 6, false)
        OR coalesce(region NOT IN ('EXT', 'NAC'), false)
        OR coalesce(dni <= 0, false)
        OR coalesce(patente IS NOT NULL AND count(*) OVER (PARTITION BY rtrim(patente, ' ')) > 1, false))
), infraccion_clean AS (
    SELECT * FROM infraccion WHERE NOT (coalesce(length(rtrim(patente, ' ')) > 6, false)
        OR coalesce(gravedad NOT IN ('GRAVE', 'MEDIO', 'LEVE'), false))
), veraz_clean AS (
    SELECT * FROM veraz QUALIFY NOT (coalesce(dni <= 0, false)
        OR coalesce(dni IS NOT NULL AND count(*) OVER (PARTITION BY dni) > 1, false))
), coche_kept AS (
    SELECT *, CASE WHEN id_emp IS NULL OR rtrim(id_emp, ' ') IN (SELECT rtrim(id_emp, ' ') FROM empresas_clean WHERE id_emp IS NOT NULL)
                   THEN 'kept' ELSE 'orphaned' END AS status
    FROM coche_clean
), veraz_kept AS (
    SELECT *, CASE WHEN dni IS NULL OR dni IN (SELECT dni FROM persona_clean) THEN 'kept' ELSE 'orphaned' END AS status
    FROM veraz_clean
), patentes_kept AS (
    SELECT *, CASE WHEN dni IS NOT NULL AND dni NOT IN (SELECT dni FROM persona_clean)
                     OR id_coche IS NOT NULL AND id_coche NOT IN (SELECT id_coche FROM coche_clean WHERE id_coche IS NOT NULL) THEN 'orphaned'
                   WHEN id_coche IN (SELECT id_coche FROM coche_kept WHERE status <> 'kept') THEN 'cascaded'
                   ELSE 'kept' END AS status
    FROM patentes_clean
), infraccion_kept AS (
    SELECT *, CASE WHEN patente IS NULL OR rtrim(patente, ' ') IN (SELECT rtrim(patente, ' ') FROM patentes_kept WHERE status = 'kept') THEN 'kept'
                   WHEN rtrim(patente, ' ') IN (SELECT rtrim(patente, ' ') FROM patentes_clean) THEN 'cascaded'
                   ELSE 'orphaned' END AS status
    FROM infraccion_clean
)
