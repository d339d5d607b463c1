-- Assuming that the first series in order of cap / forecast are capped gives a lower bound on the
-- group's factor. The true factor is the largest of these bounds.
WITH series AS (
    SELECT region, bu, master_account_id, product, if(goal >= 1e-6, goal, 0) AS goal,
           if(forecast_total >= 1e-6, forecast_total, 0) AS forecast_total,
           if(revenue_2017 >= 1e-6, revenue_2017, 0) AS base
    FROM (${linear_plan})
),
caps AS (SELECT *, coalesce(1.5 * goal * base / nullif(sum(base) OVER (PARTITION BY region, bu), 0), 0) AS cap
         FROM series),
bounds AS (
    SELECT *, (goal - coalesce(sum(cap) OVER (fill ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))
              / nullif(sum(forecast_total) OVER (fill ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 0) AS bound
    FROM caps
    WINDOW fill
        AS (PARTITION BY region, bu, forecast_total > 0 ORDER BY cap / forecast_total, master_account_id, product)
)
SELECT region, bu, master_account_id, product, forecast_total, cap,
       if(forecast_total > 0, least(cap, forecast_total * max(bound) OVER (PARTITION BY region, bu)), 0) AS target_total
FROM bounds
