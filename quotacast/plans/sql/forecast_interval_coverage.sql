WITH training AS (SELECT *, revenue[1:24] AS y, 0.3 AS alpha, 0.1 AS beta FROM (${fact_series})),
misses AS (
    SELECT bu_region_id, month_start, revenue[24 + h] - line[h] AS miss,
           1.96 * sqrt(sse / 22 * (1 + coalesce(list_sum([pow(0.3 + 0.03 * j, 2) FOR j IN range(1, h)]), 0))) AS reach
    FROM (SELECT *, ${each_plan_month} FROM (${holt_fit}))
    WHERE h <= 6 AND list_max([abs(amount) FOR amount IN y]) > 1e-6
)
SELECT bu_region_id, month_start, count(*) AS series_count, count(*) FILTER (miss < -reach - 0.005) AS below_range,
       count(*) FILTER (miss > reach + 0.005) AS above_range, avg((abs(miss) <= reach + 0.005)::INT) AS coverage
FROM misses
GROUP BY ALL
