-- One row per series, with its 24 months as a list.
SELECT region, bu, master_account_id, product, list(revenue ORDER BY month_start) AS revenue
FROM (${series_months})
GROUP BY ALL
