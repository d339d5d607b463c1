WITH training AS (
    SELECT *, revenue[1:21] AS y, alpha_pct / 100 AS alpha, beta_pct / 100 AS beta
    FROM (SELECT *, unnest([10, 30, 50, 70, 90]) AS beta_pct
          FROM (SELECT *, unnest([10, 30, 50, 70, 90]) AS alpha_pct FROM (${series})))
),
totals AS (
    SELECT region, bu, alpha_pct, beta_pct,
           sum(sqrt(list_avg([pow(line[h] - revenue[21 + h], 2) FOR h IN [1, 2, 3]]))) AS total_rmse
    FROM (${holt_fit}) GROUP BY ALL
),
compared AS (SELECT *, total_rmse <= min(total_rmse) OVER (PARTITION BY region, bu) + 0.001 AS tied FROM totals)
SELECT * EXCLUDE (tied),
       row_number() OVER (PARTITION BY region, bu ORDER BY tied DESC, alpha_pct, beta_pct) = 1 AS is_best
FROM compared
