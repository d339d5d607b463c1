SELECT bu, product, count(*) AS fact_rows, count(DISTINCT master_account_id) AS account_count,
       sum(amount) AS revenue_total
FROM (${named_facts})
WHERE region = 'Norvessa' AND revenue_date BETWEEN DATE '2017-07-01' AND DATE '2017-12-31'
GROUP BY ALL
