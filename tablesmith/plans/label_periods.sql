-- Periods during which each number of the grid kept one label.
WITH daily AS (
    SELECT anumber, datein::DATE AS day, arandomtext FROM randtableii
    QUALIFY row_number() OVER (PARTITION BY anumber, datein::DATE ORDER BY datein DESC, arandomtext) = 1
), starts AS (
    SELECT *, coalesce(lag(day) OVER w = day - 1 AND lag(arandomtext) OVER w = arandomtext, false) AS goes_on
    FROM daily WINDOW w AS (PARTITION BY anumber ORDER BY day)
), runs AS (
    SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY anumber ORDER BY day) AS run FROM starts
)
SELECT anumber, min(day) AS valid_from, max(day) AS valid_to, any_value(arandomtext) AS arandomtext, count(*)::INT AS days
FROM runs GROUP BY anumber, run
