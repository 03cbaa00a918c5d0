-- Child rows with a non-null key, and those whose key has no parent, per registry reference.
SELECT 'coche.id_emp' AS reference, count(*) AS child_rows,
       count(*) FILTER (WHERE rtrim(c.id_emp, ' ') NOT IN (
           SELECT rtrim(id_emp, ' ') FROM empresas WHERE id_emp IS NOT NULL)) AS orphan_rows
FROM coche AS c WHERE c.id_emp IS NOT NULL
UNION ALL
SELECT 'patentes.id_coche', count(*),
       count(*) FILTER (WHERE p.id_coche NOT IN (SELECT id_coche FROM coche WHERE id_coche IS NOT NULL))
FROM patentes AS p WHERE p.id_coche IS NOT NULL
UNION ALL
SELECT 'infraccion.patente', count(*),
       count(*) FILTER (WHERE rtrim(i.patente, ' ') NOT IN (
           SELECT rtrim(patente, ' ') FROM patentes WHERE patente IS NOT NULL))
FROM infraccion AS i WHERE i.patente IS NOT NULL
UNION ALL
SELECT 'patentes.dni', count(*),
       count(*) FILTER (WHERE p.dni NOT IN (SELECT dni FROM persona WHERE dni IS NOT NULL))
FROM patentes AS p WHERE p.dni IS NOT NULL
UNION ALL
SELECT 'veraz.dni', count(*),
       count(*) FILTER (WHERE v.dni NOT IN (SELECT dni FROM persona WHERE dni IS NOT NULL))
FROM veraz AS v WHERE v.dni IS NOT NULL
UNION ALL
SELECT 'documento.dni', count(*),
       count(*) FILTER (WHERE d.dni NOT IN (SELECT dni FROM persona WHERE dni IS NOT NULL))
FROM documento AS d WHERE d.dni IS NOT NULL
