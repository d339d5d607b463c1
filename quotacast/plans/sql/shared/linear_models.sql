-- Each series' linear model, fitted on all 24 months.
WITH training AS (SELECT *, revenue AS y, 0.3 AS alpha, 0.1 AS beta FROM (${series}))
SELECT * FROM (${holt_fit})
