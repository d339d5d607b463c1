WITH totals AS (
    SELECT region, bu, master_account_id, product, goal,
           list_sum([if(forecast >= 1e-6, forecast, 0) FOR forecast IN line]) AS forecast_total
    FROM (${linear_plan})
)
SELECT region, bu, master_account_id, product, forecast_total,
       sum(forecast_total) OVER (PARTITION BY region, bu) AS group_total, goal,
       if(group_total = 0, 0, forecast_total / group_total) AS group_share
FROM totals
