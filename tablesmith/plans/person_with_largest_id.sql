-- The person with the largest national ID.
SELECT * FROM persona WHERE dni = (SELECT max(dni) FROM persona)
