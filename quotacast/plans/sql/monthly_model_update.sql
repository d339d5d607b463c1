WITH RECURSIVE
training AS (
    SELECT *, revenue[1:24] AS y, 0.3 AS alpha, 0.1 AS beta FROM (${fact_series})
    WHERE list_has_any(map_keys(by_month), range(1, 31))
),
carried (master_account_id, product_id, bu_region_id, revenue, t, l, b) AS (
    SELECT master_account_id, product_id, bu_region_id, revenue, 25, final_level, final_trend FROM (${holt_fit})
    UNION ALL
    SELECT master_account_id, product_id, bu_region_id, revenue, t + 1,
           l + b + 0.3 * (revenue[t] - l - b), b + 0.03 * (revenue[t] - l - b)
    FROM carried WHERE t <= 30
)
SELECT master_account_id, product_id, bu_region_id, l AS final_level, b AS final_trend,
       greatest(l + b, 0) AS next_forecast
FROM carried WHERE t = 31
