SELECT region, bu, master_account_id, product, COLUMNS('^rev_(.*)') AS 'forecast_\1'
FROM (SELECT *, ${plan_year_columns}
      FROM (SELECT *, clamped AS amounts FROM (${linear_models})))
