WITH variants AS (SELECT *, count(*) AS copies FROM account_historical_revenue GROUP BY ALL),
listed AS (SELECT *, list_value(*COLUMNS('^rev_')) AS cells FROM variants),
summed AS (SELECT *, coalesce(list_sum([cell FOR cell IN cells IF isfinite(cell)]), 0) AS revenue FROM listed)
SELECT region, bu, master_account_id, product, sum(copies)::BIGINT AS history_rows, count(*) AS distinct_rows,
       sum(revenue * copies) AS revenue_total, revenue_total - sum(revenue) AS revenue_in_copies
FROM summed
GROUP BY region, bu, master_account_id, product
HAVING history_rows > 1
