WITH scores AS (
    SELECT *, list_avg([abs(revenue[m] - revenue[m - 1]) FOR m IN range(2, 22)]) AS mean_step FROM (${holdout_models})
)
SELECT region, bu, master_account_id, product, rmse AS rmse_linear,
       sqrt(list_avg([pow(revenue[21] - revenue[21 + h], 2) FOR h IN [1, 2, 3]])) AS rmse_last_month,
       sqrt(list_avg([pow(revenue[9 + h] - revenue[21 + h], 2) FOR h IN [1, 2, 3]])) AS rmse_last_year,
       CASE WHEN mean_step >= 1e-6 THEN list_avg([abs(line[h] - revenue[21 + h]) FOR h IN [1, 2, 3]]) / mean_step END
           AS mase,
       least(rmse_last_month, rmse_last_year) - rmse > 0.001 AS linear_wins
FROM scores
