-- The facts with their month, its number t from 1 for 2016-01, and their finite revenue or else 0.
SELECT *, date_trunc('month', revenue_date)::DATE AS month_start,
       date_diff('month', DATE '2015-12-01', revenue_date) AS t,
       CASE WHEN isfinite(revenue) THEN revenue ELSE 0 END AS amount
FROM revenue_facts
