-- Per owner: matched offences (each once per owner), distinct matched plates, latest offence day.
WITH owned AS (
    SELECT DISTINCT dni, patente, rtrim(patente, ' ') AS k FROM patentes WHERE dni IS NOT NULL AND patente IS NOT NULL
), owner_keys AS (
    SELECT DISTINCT dni, k FROM owned
), hits AS (
    SELECT o.dni, count(*) AS n, max(i.fecha) AS last_fecha
    FROM owner_keys AS o JOIN infraccion AS i ON rtrim(i.patente, ' ') = o.k
    GROUP BY o.dni
), plate_hits AS (
    SELECT o.dni, count(DISTINCT o.patente) AS plates
    FROM owned AS o WHERE o.k IN (SELECT rtrim(patente, ' ') FROM infraccion WHERE patente IS NOT NULL)
    GROUP BY o.dni
)
SELECT h.dni, CAST(h.n AS BIGINT) AS offences, CAST(p.plates AS BIGINT) AS plates, h.last_fecha
FROM hits AS h JOIN plate_hits AS p ON h.dni = p.dni
