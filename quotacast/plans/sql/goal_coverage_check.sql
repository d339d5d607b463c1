WITH counts AS (
    SELECT region, bu, count(*) AS all_series,
           count(*) FILTER (list_max([abs(amount) FOR amount IN revenue]) > 1e-6) AS active
    FROM (${series}) GROUP BY ALL
)
SELECT coalesce(region, goal_region) AS region, coalesce(bu, goal_bu) AS bu, coalesce(all_series, 0) AS series_count,
       coalesce(active, 0) AS active_series, coalesce(goal_rows, 0) AS goal_rows, listed_goal AS goal,
       CASE WHEN all_series IS NULL THEN 'no_series'
            WHEN listed_goal IS NULL THEN 'no_goal'
            WHEN listed_goal != least_goal THEN 'conflicting_goals'
            WHEN active = 0 THEN 'no_revenue'
            WHEN goal_rows > 1 THEN 'repeated_goal'
            ELSE 'ok' END AS status
FROM counts FULL JOIN (${goals}) ON region IS NOT DISTINCT FROM goal_region AND bu IS NOT DISTINCT FROM goal_bu
