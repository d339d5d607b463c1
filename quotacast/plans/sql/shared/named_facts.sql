-- The facts whose ids resolve, with names.
SELECT *, product_name AS product
FROM (${facts}) JOIN dim_product USING (product_id) JOIN (${groups}) USING (bu_region_id)
