-- One fact per valid line, month column and matching ids.
SELECT sheet_id, uploaded_at, master_account_id, product_id, bu_region_id,
       try_cast(unnest(fields[8:]) AS DOUBLE) AS revenue,
       try_strptime(unnest(header[8:]), 'Rev_%Y_%m')::DATE AS revenue_date
FROM (${revenue_lines}) JOIN dim_product USING (product_name) JOIN (${groups}) USING (region, bu)
WHERE verdict = 'valid'
