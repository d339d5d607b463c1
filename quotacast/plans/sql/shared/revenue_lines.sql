-- The lines of the revenue sheets, each with its first fault, or 'header' or 'valid'.
WITH uploads AS (FROM revenue_sheets)
SELECT *,
       fields[list_position(header, 'Region')] AS region,
       fields[list_position(header, 'BU')] AS bu,
       fields[list_position(header, 'Product')] AS product_name,
       fields[list_position(header, 'Account_Name')] AS account_name,
       fields[list_position(header, 'Industry')] AS industry,
       fields[list_position(header, 'Account_Size')] AS account_size,
       fields[list_position(header, 'Master_Account_Id')] AS account,
       try_cast(account AS BIGINT) AS master_account_id,
       coalesce(list_sort(header[1:7])
                    = ['Account_Name', 'Account_Size', 'BU', 'Industry', 'Master_Account_Id', 'Product', 'Region']
                AND len([label FOR label IN header[8:]
                         IF NOT regexp_full_match(label, 'Rev_\d{4}_(0?[1-9]|1[0-2])')]) = 0,
                false) AS header_ok,
       CASE WHEN NOT header_ok THEN 'bad_header'
            WHEN is_header THEN 'header'
            WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_fields'
            WHEN NOT regexp_full_match(account, '\d{1,18}') THEN 'bad_account'
            WHEN len([cell FOR cell IN fields[8:] IF NOT regexp_full_match(cell, '(-?\d+(\.\d+)?)?')]) > 0
                THEN 'bad_amount'
            ELSE 'valid' END AS verdict
FROM (${csv_lines})
