WITH ledger AS (
    SELECT sheet_id, CASE WHEN sheet_id > min(sheet_id) OVER (PARTITION BY csv_text) THEN 'copy'
                          WHEN sheet_id IN (SELECT sheet_id FROM (${revenue_lines}) WHERE header_ok) THEN 'loaded'
                          ELSE 'invalid' END AS status
    FROM revenue_sheets
)
SELECT ledger.sheet_id, status, count(facts.sheet_id) AS fact_rows, coalesce(sum(revenue), 0) AS revenue_total
FROM ledger LEFT JOIN (${sheet_facts}) AS facts ON facts.sheet_id = ledger.sheet_id AND status = 'loaded'
GROUP BY ALL
