SELECT region, bu, goal, sum(forecast_total) AS group_total FROM (${linear_plan}) GROUP BY ALL
