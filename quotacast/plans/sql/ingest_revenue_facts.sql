SELECT master_account_id, product_id, bu_region_id, cell AS revenue, month_start AS revenue_date
FROM (${history_cells}) JOIN dim_product ON product = product_name JOIN (${groups}) USING (region, bu)
