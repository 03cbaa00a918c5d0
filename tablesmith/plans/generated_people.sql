-- As many people from ID 20000000 as are stored with a positive one (seed 42, as of 2026-06-30).
WITH ids AS (
    SELECT unnest(range(20000000, 20000000 + n)) AS dni
    FROM (SELECT greatest(count(*), 1) AS n FROM persona WHERE dni > 0) AS r
), draws AS (
    SELECT dni,
           CAST(('0x' || substr(md5('42|persona.nombre|' || CAST(dni AS VARCHAR)), 1, 13)) AS BIGINT) / 4503599627370496.0 AS un,
           CAST(('0x' || substr(md5('42|persona.apellido|' || CAST(dni AS VARCHAR)), 1, 13)) AS BIGINT) / 4503599627370496.0 AS ua,
           CAST(('0x' || substr(md5('42|persona.fecha_nac|' || CAST(dni AS VARCHAR)), 1, 13)) AS BIGINT) / 4503599627370496.0 AS uf,
           CAST(('0x' || substr(md5('42|persona.salario|' || CAST(dni AS VARCHAR)), 1, 13)) AS BIGINT) / 4503599627370496.0 AS us
    FROM ids
), named AS (
    SELECT dni,
           ['Romulo', 'Ricardo', 'Romina', 'Fabricio', 'Francisca', 'Noa', 'Silvia', 'Priscila', 'Tiziana', 'Ana',
            'Horacio', 'Nayara', 'Mario'][1 + CAST(floor(un * 12 + 0.5) AS BIGINT)] AS nombre,
           ['Perez', 'Ortigoza', 'Tucci', 'Smith', 'Fernandez', 'Samuel', 'Veloso', 'Guevara', 'Calvo', 'Cantina',
            'Casas', 'Quesada', 'Rodriguez', 'Ike', 'Baldo', 'Vespi'][1 + CAST(floor(ua * 15 + 0.5) AS BIGINT)] AS apellido,
           DATE '2026-06-30' - CAST(6000 + floor(uf * 5000 + 0.5) AS INTEGER) AS fecha_nac,
           CAST(round(us * 10000.0, 2) AS DECIMAL(8, 2)) AS salario
    FROM draws
)
SELECT CAST(dni AS BIGINT) AS dni, nombre, apellido, CASE WHEN suffix(nombre, 'o') THEN 'M' ELSE 'F' END AS sexo,
       fecha_nac, CAST(NULL AS VARCHAR) AS observ, salario
FROM named
