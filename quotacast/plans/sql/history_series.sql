SELECT region, bu, master_account_id, product,
       coalesce(sum(CASE WHEN isfinite(COLUMNS('^rev_')) THEN COLUMNS('^rev_') END), 0)
FROM account_historical_revenue
GROUP BY region, bu, master_account_id, product
