-- Each series' linear model, fitted on 21 months, and its error on the last three.
WITH training AS (SELECT *, revenue[1:21] AS y, 0.3 AS alpha, 0.1 AS beta FROM (${series}))
SELECT *, sqrt(list_avg([pow(line[h] - revenue[21 + h], 2) FOR h IN [1, 2, 3]])) AS rmse FROM (${holt_fit})
