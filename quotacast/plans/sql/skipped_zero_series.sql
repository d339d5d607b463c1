WITH months AS (
    SELECT region, bu, master_account_id, product, month_start, count(*) AS cells, coalesce(sum(amount), 0) AS revenue,
           max(abs(amount)) AS largest
    FROM (${history_cells}) GROUP BY ALL
)
SELECT region, bu, master_account_id, product,
       concat(region, '_', bu, '_', master_account_id, '_', product) AS series_label,
       max(cells) AS history_rows,
       CASE WHEN max(largest) IS NULL THEN 'all_missing' WHEN max(largest) = 0 THEN 'all_zero' ELSE 'rows_cancel' END
           AS reason
FROM months
GROUP BY region, bu, master_account_id, product
HAVING max(abs(revenue)) <= 1e-6
