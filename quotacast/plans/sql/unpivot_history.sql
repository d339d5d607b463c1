SELECT region, master_account_id, account_name, industry, account_size, product, bu, month_start, cell AS revenue,
       strftime(month_start, 'Rev_%Y_%m') AS month_label
FROM (${history_cells})
