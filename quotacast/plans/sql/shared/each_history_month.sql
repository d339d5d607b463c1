-- Repeats a row for each month of the history, numbered by t.
unnest(range(1, 25)) AS t, unnest([make_date(2016 + m // 12, m % 12 + 1, 1) FOR m IN range(24)]) AS month_start
