-- Offences of every plate, and whether its owner is a known person and listed.
SELECT patente, (SELECT count(*) FROM infraccion i WHERE rtrim(i.patente, ' ') = rtrim(p.patente, ' ')) AS offences,
       EXISTS (SELECT 1 FROM persona o WHERE o.dni = p.dni) AS known, EXISTS (SELECT 1 FROM veraz v WHERE v.dni = p.dni) AS listed
FROM patentes p
