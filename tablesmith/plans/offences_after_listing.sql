-- Offences committed on or after the listing day of the plate's owner.
SELECT i.patente, i.fecha, i.gravedad, i.cargado
FROM infraccion AS i
WHERE EXISTS (
    SELECT 1 FROM patentes AS p JOIN veraz AS v ON p.dni = v.dni
    WHERE rtrim(p.patente, ' ') = rtrim(i.patente, ' ') AND v.desde IS NOT NULL AND i.fecha >= v.desde)
