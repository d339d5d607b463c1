SELECT region, bu, goal, sum(revenue_2017) AS revenue_2017, sum(list_sum(line)) AS forecast_unclamped,
       sum(forecast_total) AS forecast_clamped, count(*) FILTER (list_min(line) < -0.001) AS negative_series,
       goal - forecast_clamped AS gap, CASE WHEN forecast_clamped >= 1e-6 THEN goal / forecast_clamped END AS stretch
FROM (${linear_plan})
GROUP BY region, bu, goal
