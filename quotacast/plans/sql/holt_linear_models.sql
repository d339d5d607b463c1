SELECT region, bu, master_account_id, product, start_level, start_trend, sse, final_level, final_trend
FROM (${linear_models})
