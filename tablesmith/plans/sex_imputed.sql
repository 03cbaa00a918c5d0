-- Missing sex filled from the first name's last character.
SELECT dni, nombre, coalesce(sexo, CASE WHEN suffix(nombre, 'o') THEN 'M' ELSE 'F' END) AS sexo
FROM persona
