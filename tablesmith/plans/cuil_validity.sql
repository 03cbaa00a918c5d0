-- Weighted modulo-11 check digit of each person's 11-digit labour ID.
SELECT dni, cuil,
       coalesce(cuil BETWEEN 10000000000 AND 99999999999
                AND (CASE WHEN 11 - (s % 11) = 11 THEN 0 ELSE 11 - (s % 11) END) = cuil % 10,
                false) AS valid
FROM (
    SELECT dni, cuil,
           5 * ((cuil // 10000000000) % 10) + 4 * ((cuil // 1000000000) % 10)
         + 3 * ((cuil // 100000000) % 10) + 2 * ((cuil // 10000000) % 10)
         + 7 * ((cuil // 1000000) % 10) + 6 * ((cuil // 100000) % 10)
         + 5 * ((cuil // 10000) % 10) + 4 * ((cuil // 1000) % 10)
         + 3 * ((cuil // 100) % 10) + 2 * ((cuil // 10) % 10) AS s
    FROM persona
) AS digits
