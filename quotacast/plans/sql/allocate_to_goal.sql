SELECT region, bu, master_account_id, product, month_start, clamped[h] AS forecast, clamped[h] * scale AS target
FROM (SELECT *, ${each_plan_month} FROM (${linear_plan}))
