-- Revenue by series and month.
SELECT region, bu, master_account_id, product, month_start, coalesce(sum(amount), 0) AS revenue
FROM (${history_cells})
GROUP BY ALL
