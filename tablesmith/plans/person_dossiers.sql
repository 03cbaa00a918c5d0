-- Documents, plates, makers, offences and credit listing of every person.
SELECT p.dni,
    (SELECT count(*) FROM (SELECT DISTINCT d.documento.tipo, d.documento.num FROM documento d
        WHERE d.dni = p.dni AND d.documento.tipo IS NOT NULL AND d.documento.num IS NOT NULL)) AS documents,
    (SELECT count(*) FROM patentes t WHERE t.dni = p.dni) AS plates,
    (SELECT count(DISTINCT rtrim(e.id_emp, ' ')) FROM patentes t JOIN coche c ON c.id_coche = t.id_coche
        JOIN empresas e ON rtrim(e.id_emp, ' ') = rtrim(c.id_emp, ' ') WHERE t.dni = p.dni) AS makers,
    coalesce(o.offences, 0) AS offences, coalesce(o.grave, 0) AS grave, o.last_fecha,
    EXISTS (SELECT 1 FROM veraz v WHERE v.dni = p.dni) AS listed,
    (SELECT max(v.desde) FROM veraz v WHERE v.dni = p.dni) AS desde
FROM persona p LEFT JOIN (
    SELECT w.dni, count(*) AS offences, count(*) FILTER (WHERE i.gravedad = 'GRAVE') AS grave, max(i.fecha) AS last_fecha
    FROM infraccion i JOIN (SELECT DISTINCT dni, rtrim(patente, ' ') AS plate FROM patentes) w
        ON w.plate = rtrim(i.patente, ' ')
    GROUP BY w.dni
) o ON o.dni = p.dni
