-- Valid, kept, orphaned and cascaded rows of each table; follows coherent_rows.sql.
SELECT table_name, count(*) AS rows_clean, count(*) FILTER (WHERE status = 'kept') AS rows_kept,
       count(*) FILTER (WHERE status = 'orphaned') AS rows_orphaned, count(*) FILTER (WHERE status = 'cascaded') AS rows_cascaded
FROM (
    SELECT 'persona' AS table_name, 'kept' AS status FROM persona_clean
    UNION ALL SELECT 'empresas', 'kept' FROM empresas_clean
    UNION ALL SELECT 'coche', status FROM coche_kept
    UNION ALL SELECT 'patentes', status FROM patentes_kept
    UNION ALL SELECT 'infraccion', status FROM infraccion_kept
    UNION ALL SELECT 'veraz', status FROM veraz_kept
) GROUP BY table_name
