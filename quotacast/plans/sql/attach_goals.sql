SELECT region, bu, master_account_id, product, forecast_total, goal FROM (${linear_plan})
