SELECT product_id, bu_region_id, revenue_date, count(*) AS fact_rows, coalesce(sum(revenue), 0) AS revenue_total
FROM (${sheet_facts})
GROUP BY ALL
