SELECT * FROM (${restated_revenue})
