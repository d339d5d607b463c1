SELECT *, month_start >= DATE '2017-10-01' AS held_out FROM (${series_months})
