WITH counts AS (
    SELECT master_account_id, product_id, bu_region_id, count(*) AS fact_rows
    FROM (${facts}) WHERE t BETWEEN 7 AND 30 GROUP BY ALL
),
training AS (SELECT *, revenue[7:30] AS y, 0.3 AS alpha, 0.1 AS beta FROM (${fact_series}))
SELECT counts.*, final_level, final_trend, list_sum(clamped) AS forecast_total
FROM counts JOIN (${holt_fit}) AS models
  ON counts.master_account_id IS NOT DISTINCT FROM models.master_account_id
 AND counts.product_id = models.product_id AND counts.bu_region_id = models.bu_region_id
