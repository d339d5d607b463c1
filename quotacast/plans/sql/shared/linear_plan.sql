-- The linear models with their group's goal and the factor from clamped forecasts to targets.
SELECT models.*, coalesce(listed_goal, 0) AS goal, list_sum(clamped) AS forecast_total,
       list_sum(revenue[13:24]) AS revenue_2017,
       sum(list_sum(clamped)) OVER (PARTITION BY region, bu) AS group_total,
       CASE WHEN group_total >= 1e-6 THEN goal / group_total ELSE 0 END AS scale
FROM (${linear_models}) AS models
LEFT JOIN (${goals}) ON region IS NOT DISTINCT FROM goal_region AND bu IS NOT DISTINCT FROM goal_bu
