-- Every person with their bucket and the load that stored them: plate owners first.
SELECT p.*, CAST(trunc(p.dni / 100000) AS BIGINT) AS bucket,
       CAST(CASE WHEN p.dni IN (SELECT dni FROM patentes WHERE dni IS NOT NULL) THEN 1 ELSE 2 END AS INTEGER) AS load
FROM persona AS p
