WITH months AS (
    SELECT region, industry, account_size, month_start, coalesce(sum(amount), 0) AS revenue
    FROM (${history_cells}) GROUP BY ALL
),
training AS (
    SELECT region, industry, account_size, list(revenue ORDER BY month_start) AS y, 0.3 AS alpha, 0.1 AS beta
    FROM months GROUP BY ALL
)
SELECT region, industry, account_size, month_start, clamped[h] AS forecast, y[12 + h] AS prior_year
FROM (SELECT *, ${each_plan_month} FROM (${holt_fit}))
