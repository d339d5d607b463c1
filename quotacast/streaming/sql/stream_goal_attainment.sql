WITH months AS (
    SELECT region, bu, month_start, sum(amount) AS revenue
    FROM (${facts}) JOIN (${groups}) USING (bu_region_id) WHERE year(revenue_date) = 2018 GROUP BY ALL
)
SELECT months.*, sum(revenue) OVER (PARTITION BY region, bu ORDER BY month_start) AS revenue_to_date,
       coalesce(listed_goal, 0) AS goal, revenue_to_date / nullif(goal, 0) AS attainment
FROM months LEFT JOIN (${goals}) ON region IS NOT DISTINCT FROM goal_region AND bu IS NOT DISTINCT FROM goal_bu
