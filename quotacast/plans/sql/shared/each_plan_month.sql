-- Repeats a row for each month of the plan year, numbered by h.
unnest(range(1, 13)) AS h, unnest([make_date(2018, m, 1) FOR m IN range(1, 13)]) AS month_start
