WITH months AS (
    SELECT master_account_id, product_id, bu_region_id, t, count(*) FILTER (late) AS late_rows,
           sum(if(late, amount, 0)) AS late_revenue, sum(if(late, 0, amount)) AS on_time, sum(amount) AS in_all
    FROM (SELECT *, loaded_at >= TIMESTAMP '2018-01-10' AS late FROM (${facts}) WHERE t BETWEEN 1 AND 24)
    GROUP BY ALL
),
sparse AS (
    SELECT master_account_id, product_id, bu_region_id, sum(late_rows)::BIGINT AS late_rows,
           sum(late_revenue) AS late_revenue,
           [map(list(t), list(on_time)), map(list(t), list(in_all))] AS versions
    FROM months GROUP BY ALL
),
training AS (
    SELECT *, [coalesce(by_month[m], 0) FOR m IN range(1, 25)] AS y, 0.3 AS alpha, 0.1 AS beta
    FROM (SELECT *, unnest(['then', 'now']) AS moment, unnest(versions) AS by_month FROM sparse WHERE late_rows > 0)
)
SELECT master_account_id, product_id, bu_region_id, late_rows, late_revenue,
       sum(list_sum(clamped)) FILTER (moment = 'then') AS forecast_then,
       sum(list_sum(clamped)) FILTER (moment = 'now') AS forecast_now
FROM (${holt_fit})
GROUP BY ALL
