SELECT master_account_id,
       last(account_name ORDER BY uploaded_at, sheet_id, line_no) FILTER (account_name != '') AS account_name,
       last(industry ORDER BY uploaded_at, sheet_id, line_no) FILTER (industry != '') AS industry,
       last(account_size ORDER BY uploaded_at, sheet_id, line_no) FILTER (account_size != '') AS account_size,
       count(DISTINCT sheet_id) AS sheet_count
FROM (${revenue_lines})
WHERE verdict = 'valid'
GROUP BY master_account_id
