-- Offences made with a plate whose owner is in the credit-bureau listing.
SELECT i.patente, i.fecha, i.gravedad, i.cargado
FROM infraccion AS i
WHERE rtrim(i.patente, ' ') IN (
    SELECT rtrim(p.patente, ' ') FROM patentes AS p JOIN veraz AS v ON p.dni = v.dni
    WHERE p.dni IS NOT NULL AND p.patente IS NOT NULL)
