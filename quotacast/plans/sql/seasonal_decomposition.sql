WITH trends AS (
    SELECT region, bu, master_account_id, product, month_start, revenue[t] AS amount,
           CASE WHEN t BETWEEN 7 AND 18 THEN (list_sum(revenue[t - 6:t + 5]) + list_sum(revenue[t - 5:t + 6])) / 24 END
               AS trend
    FROM (SELECT *, ${each_history_month} FROM (${series}))
)
SELECT region, bu, master_account_id, product, month_start, amount AS revenue, trend,
       avg(amount - trend) OVER (PARTITION BY region, bu, master_account_id, product, month(month_start))
           - avg(amount - trend) OVER (PARTITION BY region, bu, master_account_id, product) AS seasonal,
       amount - trend - seasonal AS residual
FROM trends
