WITH training AS (
    SELECT *, revenue[1:train_months] AS y, 0.3 AS alpha, 0.1 AS beta
    FROM (SELECT *, unnest(range(12, 22))::INT AS train_months FROM (${series}))
),
misses AS (
    SELECT *, line[horizon] - revenue[train_months + horizon] AS miss
    FROM (SELECT *, unnest([1, 2, 3]) AS horizon FROM (${holt_fit}))
)
SELECT region, bu, train_months, horizon, count(*) AS series_count, avg(miss) AS bias, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse
FROM misses
GROUP BY ALL
