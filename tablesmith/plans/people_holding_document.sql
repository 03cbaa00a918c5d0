-- People holding the DNI document with the smallest number.
SELECT DISTINCT p.*
FROM persona AS p
WHERE p.dni IN (
    SELECT dni FROM documento
    WHERE documento.tipo = 'DNI'
      AND documento.num = (SELECT min(documento.num) FROM documento WHERE documento.tipo = 'DNI'))
