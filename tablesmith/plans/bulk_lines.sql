-- The kept rows as lines for a database's bulk loader; follows coherent_rows.sql.
SELECT 'persona' AS table_name,
    coalesce(dni::VARCHAR, '\N') || chr(9) || coalesce(replace(replace(replace(replace(replace(replace(replace(nombre, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), chr(8), '\b'), chr(12), '\f'), chr(11), '\v'), '\N') || chr(9) || coalesce(replace(replace(replace(replace(replace(replace(replace(apellido, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), chr(8), '\b'), chr(12), '\f'), chr(11), '\v'), '\N') || chr(9) || coalesce(replace(replace(replace(replace(replace(replace(replace(rtrim(sexo, ' '), '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), chr(8), '\b'), chr(12), '\f'), chr(11), '\v'), '\N') || chr(9) || coalesce(fecha_nac::VARCHAR, '\N') || chr(9) || coalesce(replace(replace(replace(replace(replace(replace(replace(observ, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), chr(8), '\b'), chr(12), '\f'), chr(11), '\v'), '\N') || chr(9) || coalesce(salario::VARCHAR, '\N') AS line
FROM persona_clean
UNION ALL SELECT 'empresas' AS table_name,
    coalesce(replace(replace(replace(replace(replace(replace(replace(rtrim(id_emp, ' '), '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), chr(8), '\b'), chr(12), '\f'), chr(11), '\v'), '\N') || chr(9) || coalesce(replace(replace(replace(replace(replace(replace(replace(nombre_emp, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), chr(8), '\b'), chr(12), '\f'), chr(11), '\v'), '\N') || chr(9) || coalesce(replace(replace(replace(replace(replace(replace(replace(pais, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), chr(8), '\b'), chr(12), '\f'), chr(11), '\v'), '\N') AS line
FROM empresas_clean
UNION ALL SELECT 'coche' AS table_name,
    coalesce(id_coche::VARCHAR, '\N') || chr(9) || coalesce(replace(replace(replace(replace(replace(replace(replace(rtrim(id_emp, ' '), '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), chr(8), '\b'), chr(12), '\f'), chr(11), '\v'), '\N') || chr(9) || coalesce(replace(replace(replace(replace(replace(replace(replace(modelo, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), chr(8), '\b'), chr(12), '\f'), chr(11), '\v'), '\N') AS line
FROM coche_kept WHERE status = 'kept'
UNION ALL SELECT 'patentes' AS table_name,
    coalesce(dni::VARCHAR, '\N') || chr(9) || coalesce(id_coche::VARCHAR, '\N') || chr(9) || coalesce(replace(replace(replace(replace(replace(replace(replace(rtrim(patente, ' '), '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), chr(8), '\b'), chr(12), '\f'), chr(11), '\v'), '\N') || chr(9) || coalesce(replace(replace(replace(replace(replace(replace(replace(region, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), chr(8), '\b'), chr(12), '\f'), chr(11), '\v'), '\N') || chr(9) || coalesce(anno::VARCHAR, '\N') AS line
FROM patentes_kept WHERE status = 'kept'
UNION ALL SELECT 'infraccion' AS table_name,
    coalesce(replace(replace(replace(replace(replace(replace(replace(rtrim(patente, ' '), '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), chr(8), '\b'), chr(12), '\f'), chr(11), '\v'), '\N') || chr(9) || coalesce(fecha::VARCHAR, '\N') || chr(9) || coalesce(replace(replace(replace(replace(replace(replace(replace(gravedad, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), chr(8), '\b'), chr(12), '\f'), chr(11), '\v'), '\N') AS line
FROM infraccion_kept WHERE status = 'kept'
UNION ALL SELECT 'veraz' AS table_name,
    coalesce(dni::VARCHAR, '\N') || chr(9) || coalesce(desde::VARCHAR, '\N') || chr(9) || coalesce(replace(replace(replace(replace(replace(replace(replace(descripcion, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), chr(8), '\b'), chr(12), '\f'), chr(11), '\v'), '\N') AS line
FROM veraz_kept WHERE status = 'kept'
