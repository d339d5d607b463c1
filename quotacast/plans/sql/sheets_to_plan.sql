WITH months AS (
    SELECT region, bu, master_account_id, product_name AS product,
           date_diff('month', DATE '2015-12-01', revenue_date) AS t, sum(revenue) AS revenue
    FROM (${restated_revenue}) JOIN dim_product USING (product_id) JOIN (${groups}) USING (bu_region_id)
    GROUP BY ALL
),
sparse AS (SELECT region, bu, master_account_id, product, map(list(t), list(revenue)) AS by_month
           FROM months GROUP BY ALL),
training AS (SELECT *, [coalesce(by_month[m], 0) FOR m IN range(1, 25)] AS y, 0.3 AS alpha, 0.1 AS beta FROM sparse),
totals AS (
    SELECT models.*, coalesce(rev_2018_to_be_allocated, 0) AS goal,
           sum(list_sum(clamped)) OVER (PARTITION BY models.region, models.bu) AS group_total
    FROM (${holt_fit}) AS models
    LEFT JOIN (${merged_goals}) AS goals
           ON models.region IS NOT DISTINCT FROM goals.region AND models.bu IS NOT DISTINCT FROM goals.bu
),
plan AS (
    SELECT *, [CASE WHEN group_total >= 1e-6 THEN forecast * goal / group_total ELSE 0 END FOR forecast IN clamped]
               AS amounts
    FROM totals
)
SELECT region, bu, master_account_id, product, ${plan_year_columns}
FROM plan
