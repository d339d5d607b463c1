SELECT region, bu, master_account_id, product, month_start, y[t] AS revenue, y[t] - errors[t] AS expected,
       errors[t] / sigma AS score
FROM (SELECT *, ${each_history_month} FROM (${linear_models}))
WHERE abs(errors[t]) > 3 * sigma + 0.005
