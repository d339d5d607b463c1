SELECT master_account_id, product_id, bu_region_id, month_start, count(*) AS fact_rows, sum(amount) AS revenue,
       max(loaded_at)::DATE AS last_load_date
FROM (SELECT DISTINCT * FROM (${facts}))
GROUP BY ALL
