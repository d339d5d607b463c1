WITH amounts AS (
    SELECT region, bu, master_account_id, product, month_start, revenue AS in_history, NULL AS in_facts
    FROM (${series_months})
    UNION ALL
    SELECT region, bu, master_account_id, product, month_start, NULL, amount
    FROM (${named_facts}) WHERE t BETWEEN 1 AND 24
)
SELECT region, bu, master_account_id, product, month_start, coalesce(sum(in_history), 0) AS history_revenue,
       coalesce(sum(in_facts), 0) AS fact_revenue,
       CASE WHEN sum(count(in_facts)) OVER same_series = 0 THEN 'only_history'
            WHEN sum(count(in_history)) OVER same_series = 0 THEN 'only_facts'
            ELSE 'differs' END AS status
FROM amounts
GROUP BY region, bu, master_account_id, product, month_start
WINDOW same_series AS (PARTITION BY region, bu, master_account_id, product)
QUALIFY abs(history_revenue - fact_revenue) > 0.005
