WITH unknown AS (
    SELECT product, count(*) AS history_rows, lower(trim(product, ' ' || chr(160))) AS plain
    FROM account_historical_revenue ANTI JOIN dim_product ON product = product_name
    GROUP BY product
),
known AS (SELECT lower(trim(product_name, ' ' || chr(160))) AS plain, min(product_id) AS known_id
          FROM dim_product GROUP BY ALL)
SELECT product, history_rows, if(known_id IS NULL, 'new', 'alias') AS action,
       coalesce(known_id, (SELECT coalesce(max(product_id), 0) FROM dim_product)
                          + dense_rank() OVER (PARTITION BY known_id ORDER BY plain)) AS product_id
FROM unknown LEFT JOIN known USING (plain)
WHERE plain != ''
