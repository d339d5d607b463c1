SELECT region, bu, master_account_id, product, product_id, bu_region_id
FROM account_historical_revenue JOIN dim_product ON product = product_name JOIN (${groups}) USING (region, bu)
