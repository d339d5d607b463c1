SELECT month_start, count(*) FILTER (cell IS NULL) AS null_cells,
       count(*) FILTER (NOT isfinite(cell)) AS non_finite_cells,
       count(*) FILTER (amount = 0) AS zero_cells, count(*) FILTER (amount < 0) AS negative_cells,
       count(*) FILTER (amount > 0) AS positive_cells, coalesce(sum(amount), 0) AS revenue_total,
       min(amount) AS revenue_min, max(amount) AS revenue_max
FROM (${history_cells})
GROUP BY month_start
