WITH months AS (
    SELECT r_name AS region, c_mktsegment AS bu, c_custkey AS master_account_id, p_type AS product,
           coalesce(date_diff('month', DATE '1998-12-01', o_orderdate::DATE), 0) AS t,
           sum(l_extendedprice * (1 - l_discount)) FILTER (isfinite(l_extendedprice * (1 - l_discount))) AS revenue
    FROM lineitem
    JOIN orders ON l_orderkey = o_orderkey
    JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    JOIN region ON n_regionkey = r_regionkey
    JOIN part ON l_partkey = p_partkey
    GROUP BY ALL
),
sparse AS (SELECT region, bu, master_account_id, product, map(list(t), list(revenue)) AS by_month
           FROM months GROUP BY ALL),
training AS (SELECT *, [coalesce(by_month[m], 0) FOR m IN range(1, 25)] AS y, 0.3 AS alpha, 0.1 AS beta FROM sparse),
totals AS (
    SELECT *, 1.1 * sum(list_sum(y[13:24])) OVER same_group AS goal,
           sum(list_sum(clamped)) OVER same_group AS group_total
    FROM (${holt_fit})
    WINDOW same_group AS (PARTITION BY region, bu)
)
SELECT region, bu, master_account_id, product, make_date(2001, h, 1) AS month_start, clamped[h] AS forecast,
       if(group_total >= 1e-6, clamped[h] * goal / group_total, 0) AS target
FROM (SELECT *, unnest(range(1, 13)) AS h FROM totals)
