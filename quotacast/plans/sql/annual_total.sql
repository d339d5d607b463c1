SELECT region, bu, master_account_id, product, forecast_total FROM (${linear_plan})
