SELECT sheet_id, line_no,
       CASE WHEN verdict != 'valid' THEN verdict
            WHEN NOT EXISTS (FROM dim_product AS known WHERE known.product_name = lines.product_name)
                THEN 'unknown_product'
            WHEN NOT EXISTS (FROM (${groups}) AS known WHERE known.region = lines.region AND known.bu = lines.bu)
                THEN 'unknown_group'
       END AS reason
FROM (${revenue_lines}) AS lines
WHERE header_ok != is_header AND reason IS NOT NULL
