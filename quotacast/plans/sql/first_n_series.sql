SELECT * FROM (${series_months})
QUALIFY rank() OVER (ORDER BY region NULLS LAST, bu NULLS LAST, master_account_id NULLS LAST, product NULLS LAST) = 1
