-- Odd steps scale each product's series to its aim, and even steps each group's to its goal.
WITH RECURSIVE
series AS (
    SELECT region, bu, master_account_id, product, if(goal >= 1e-6, goal, 0) AS goal, revenue_2017,
           if(forecast_total >= 1e-6, forecast_total, 0) AS forecast_total,
           sum(revenue_2017) OVER (PARTITION BY product) AS base
    FROM (${linear_plan})
),
started AS (
    SELECT *, coalesce(forecast_total * goal / nullif(sum(forecast_total) OVER same_group, 0), 0) AS target_total
    FROM series
    WINDOW same_group AS (PARTITION BY region, bu)
),
steps AS (
    SELECT region, bu, master_account_id, product, forecast_total, target_total, goal, 0 AS step,
           if(base >= 1e-6, base * sum(target_total) OVER () / sum(if(base >= 1e-6, revenue_2017, 0)) OVER (), 0) AS aim
    FROM started
    UNION ALL
    SELECT region, bu, master_account_id, product, forecast_total,
           CASE WHEN target_total = 0 THEN 0
                WHEN step % 2 = 1 THEN target_total * goal / sum(target_total) OVER (PARTITION BY region, bu)
                WHEN aim > 0 THEN target_total * aim / sum(target_total) OVER (PARTITION BY product)
                ELSE target_total END,
           goal, step + 1, aim
    FROM steps WHERE step < 40
)
SELECT region, bu, master_account_id, product, forecast_total, target_total FROM steps WHERE step = 40
