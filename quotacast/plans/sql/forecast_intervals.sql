SELECT region, bu, master_account_id, product, month_start, line[h] AS forecast,
       sqrt(sse / 22 * (1 + coalesce(list_sum([pow(0.3 + 0.03 * j, 2) FOR j IN range(1, h)]), 0))) AS std_error,
       forecast - 1.96 * std_error AS lower_95, forecast + 1.96 * std_error AS upper_95
FROM (SELECT *, ${each_plan_month} FROM (${linear_models}))
