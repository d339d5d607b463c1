SELECT region, bu, master_account_id, product, make_date(2016 + m // 12, m % 12 + 1, 1) AS month_start,
       concat(region, '_', bu, '_', master_account_id, '_', product) AS series_label,
       if(m < 24, 'Train', 'Holt-Linear') AS line_name, amount
FROM (SELECT *, unnest(range(36)) AS m, unnest(revenue || line) AS amount FROM (${linear_models}))
WHERE list_max([abs(month) FOR month IN revenue]) > 1e-6
