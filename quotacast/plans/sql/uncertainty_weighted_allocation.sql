-- Assuming that only the first series in falling order of forecast / spread stay above zero gives
-- an upper bound on the group's factor. The true factor is the least of these bounds.
WITH series AS (
    SELECT *, if(list_max([abs(amount) FOR amount IN revenue]) > 1e-6, greatest(sigma, 1), 0) AS spread
    FROM (${linear_plan})
),
bounds AS (
    SELECT *, (goal - sum(forecast_total) OVER kept) / nullif(sum(spread) OVER kept, 0) AS bound
    FROM series
    WINDOW kept AS (PARTITION BY region, bu, spread > 0 ORDER BY forecast_total / spread DESC)
)
SELECT region, bu, master_account_id, product, forecast_total, spread,
       if(goal > 0 AND spread > 0, greatest(forecast_total + spread * min(bound) OVER (PARTITION BY region, bu), 0), 0)
           AS target_total
FROM bounds
