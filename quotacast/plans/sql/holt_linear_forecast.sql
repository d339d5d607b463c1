SELECT region, bu, master_account_id, product, month_start, line[h] AS forecast
FROM (SELECT *, ${each_plan_month} FROM (${linear_models}))
