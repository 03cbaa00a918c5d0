-- Every person with the bucket dni div 100000 (truncating toward zero).
SELECT *, CAST(trunc(dni / 100000) AS BIGINT) AS bucket FROM persona
