-- Models with C appended on every row of a repeated (maker, model) pair.
WITH rep AS (
    SELECT rtrim(id_emp, ' ') AS e, modelo FROM coche
    WHERE id_emp IS NOT NULL AND modelo IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
)
SELECT c.id_coche, c.id_emp, CASE WHEN r.e IS NOT NULL THEN c.modelo || 'C' ELSE c.modelo END AS modelo
FROM coche AS c LEFT JOIN rep AS r ON rtrim(c.id_emp, ' ') = r.e AND c.modelo = r.modelo
