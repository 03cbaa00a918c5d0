-- Batch 1 of the grid: daily points over five months up to the last stored point, numbers from 1,
-- each labelled by a rounded draw keyed by (batch, point, number).
WITH points AS (
    SELECT unnest(generate_series(max(datein) - INTERVAL 5 MONTH, max(datein), INTERVAL 1 DAY)) AS datein,
           count(DISTINCT anumber) AS hi
    FROM randtableii
), grid AS (
    SELECT datein, CAST(unnest(range(1, hi + 1)) AS INTEGER) AS anumber FROM points
)
SELECT datein, anumber,
       ['Gandalf', 'Dumbledore', 'Theodore', 'Clarkson', 'Crawley', 'Fernandez', 'Aquamenti', 'Cicerus',
        'Tiffany', 'Polka', 'Beer', 'Glasses', 'Cigar'][1 + CAST(floor(
           CAST(('0x' || substr(md5('42|randtableii.arandomtext|1|' || CAST(epoch_us(datein) AS VARCHAR) || '|'
                                    || CAST(anumber AS VARCHAR)), 1, 13)) AS BIGINT) / 4503599627370496.0 * 12 + 0.5)
           AS BIGINT)] AS arandomtext
FROM grid
