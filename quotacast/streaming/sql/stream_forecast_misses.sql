WITH booked AS (
    SELECT region, bu, master_account_id, product, month_start, sum(amount) AS actual
    FROM (${named_facts}) WHERE year(revenue_date) = 2018 GROUP BY ALL
)
SELECT booked.* EXCLUDE (actual), clamped[month(month_start)] AS forecast, sigma, actual
FROM booked JOIN (${linear_models}) AS models
  ON booked.region IS NOT DISTINCT FROM models.region AND booked.bu IS NOT DISTINCT FROM models.bu
 AND booked.master_account_id IS NOT DISTINCT FROM models.master_account_id
 AND booked.product IS NOT DISTINCT FROM models.product
WHERE abs(actual - forecast) > 3 * sigma + 0.005
