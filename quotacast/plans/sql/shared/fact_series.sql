-- One row per series of the facts, with the 30 months from 2016-01 as a list.
WITH months AS (
    SELECT master_account_id, product_id, bu_region_id, t, sum(amount) AS amount FROM (${facts}) GROUP BY ALL
),
sparse AS (SELECT master_account_id, product_id, bu_region_id, map(list(t), list(amount)) AS by_month
           FROM months GROUP BY ALL)
SELECT *, [coalesce(by_month[m], 0) FOR m IN range(1, 31)] AS revenue FROM sparse
