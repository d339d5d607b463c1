SELECT bu_region_id, loaded_at::DATE AS load_date, count(*) AS fact_rows,
       count(*) FILTER (master_account_id IS NULL OR isfinite(revenue) IS NOT TRUE) AS incomplete_rows,
       count(*) FILTER (delay > 1) AS late_rows, max(delay)::INT AS max_delay_months,
       sum(amount) AS revenue_total, sum(if(delay > 1, amount, 0)) AS late_revenue
FROM (SELECT *, date_diff('month', month_start, date_trunc('month', loaded_at)::DATE) AS delay FROM (${facts}))
GROUP BY ALL
