-- Smoothing by a tenth weighs a sale by 0.9 for each later sale, and by 0.1 unless it is the first.
WITH sales AS (
    SELECT region, bu, master_account_id, product, revenue[t] AS size, t - lag(t, 1, 0) OVER in_order AS gap,
           pow(0.9, count(*) OVER same_series - row_number() OVER in_order) * if(row_number() OVER in_order = 1, 1, 0.1)
               AS weight
    FROM (SELECT *, ${each_history_month} FROM (${series}))
    WHERE revenue[t] > 0.005
    WINDOW same_series AS (PARTITION BY region, bu, master_account_id, product),
           in_order AS (PARTITION BY region, bu, master_account_id, product ORDER BY t)
)
SELECT region, bu, master_account_id, product, count(*)::INT AS sale_months, sum(weight * size) AS sale_size,
       sum(weight * gap) AS sale_gap, sale_size / sale_gap AS monthly_forecast
FROM sales
GROUP BY region, bu, master_account_id, product
HAVING count(*) <= 12
