-- With two years, a month's own effect leaves only how its yearly change differs from the mean change.
WITH months AS (
    SELECT region, bu, master_account_id, product, t, revenue[t] AS amount, revenue[t + 12] - revenue[t] AS change,
           regr_intercept(revenue[t], t) OVER same_series + t * regr_slope(revenue[t], t) OVER same_series AS on_line
    FROM (SELECT *, ${each_history_month} FROM (${series}))
    WINDOW same_series AS (PARTITION BY region, bu, master_account_id, product)
)
SELECT region, bu, master_account_id, product, sum(pow(amount - on_line, 2)) AS rss_line,
       6 * var_pop(change) AS rss_seasonal,
       avg(change) / 12 AS slope, rss_line - rss_seasonal > 2.818 * rss_seasonal + 0.01 AS is_seasonal
FROM months
GROUP BY region, bu, master_account_id, product
