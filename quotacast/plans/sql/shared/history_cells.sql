-- One row per row and month of the wide history. amount is the cell if it is finite.
SELECT * EXCLUDE (label), strptime(label, 'rev_%Y_%m')::DATE AS month_start,
       CASE WHEN isfinite(cell) THEN cell END AS amount
FROM account_historical_revenue UNPIVOT INCLUDE NULLS (cell FOR label IN (COLUMNS('^rev_')))
