WITH held_out AS (
    SELECT product, line[h] - revenue[9 + h] AS lead, revenue[21 + h] - revenue[9 + h] AS change
    FROM (SELECT *, unnest([1, 2, 3]) AS h FROM (${holdout_models}))
),
weights AS (
    SELECT product,
           if(max(abs(lead)) > 0.001, least(greatest(sum(lead * change) / sum(lead * lead), 0), 1), 1) AS linear_weight
    FROM held_out GROUP BY product
)
SELECT region, bu, master_account_id, months.product, month_start, linear_weight,
       greatest(linear_weight * line[h] + (1 - linear_weight) * revenue[12 + h], 0) AS forecast
FROM (SELECT *, ${each_plan_month} FROM (${linear_models})) AS months
JOIN weights ON months.product IS NOT DISTINCT FROM weights.product
