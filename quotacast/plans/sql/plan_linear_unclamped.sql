WITH totals AS (
    SELECT *, list_sum(line) AS own_total, sum(list_sum(line)) OVER (PARTITION BY region, bu) AS net_total
    FROM (${linear_plan})
),
plan AS (
    SELECT *, [CASE WHEN least(abs(own_total), abs(net_total)) > 1e-6 THEN forecast * goal / net_total ELSE 0 END
               FOR forecast IN line] AS amounts
    FROM totals
)
SELECT region, bu, master_account_id, product, ${plan_year_columns}
FROM plan
