-- Plates and origins conformed to CHAR(6) and CHAR(3), with whether both fit.
SELECT patente AS patente_raw,
       CASE WHEN length(rtrim(patente, ' ')) <= 6 THEN rpad(rtrim(patente, ' '), 6, ' ') END AS patente,
       CASE WHEN length(rtrim(region, ' ')) <= 3 THEN rpad(rtrim(region, ' '), 3, ' ') END AS region,
       (patente IS NULL OR length(rtrim(patente, ' ')) <= 6)
           AND (region IS NULL OR length(rtrim(region, ' ')) <= 3) AS fits
FROM patentes
