WITH training AS (
    SELECT *, revenue[7:30] AS y, 0.3 AS alpha, 0.1 AS beta FROM (${fact_series}) JOIN (${groups}) USING (bu_region_id)
),
totals AS (
    SELECT *, greatest(coalesce(listed_goal, 0) - sum(list_sum(revenue[25:30])) OVER same_group, 0) AS remaining_goal,
           sum(list_sum(clamped[1:6])) OVER same_group AS group_total
    FROM (${holt_fit})
    LEFT JOIN (${goals}) ON region IS NOT DISTINCT FROM goal_region AND bu IS NOT DISTINCT FROM goal_bu
    WINDOW same_group AS (PARTITION BY region, bu)
)
SELECT master_account_id, product_id, bu_region_id, make_date(2018, 6 + h, 1) AS month_start, clamped[h] AS forecast,
       remaining_goal, if(group_total >= 1e-6, clamped[h] * remaining_goal / group_total, 0) AS target
FROM (SELECT *, unnest(range(1, 7)) AS h FROM totals)
