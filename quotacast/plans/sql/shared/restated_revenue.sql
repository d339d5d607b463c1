-- Monthly revenue: the latest sheet's amounts where there are any, and the booked facts elsewhere.
WITH offers AS (
    SELECT master_account_id, product_id, bu_region_id, revenue_date, sum(revenue) AS revenue, sheet_id, uploaded_at
    FROM (${sheet_facts}) WHERE revenue IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT master_account_id, product_id, bu_region_id, month_start, sum(amount), NULL, NULL
    FROM (${facts}) GROUP BY ALL
)
SELECT * EXCLUDE (uploaded_at) FROM offers
QUALIFY row_number() OVER (PARTITION BY master_account_id, product_id, bu_region_id, revenue_date
                           ORDER BY uploaded_at DESC NULLS LAST, sheet_id DESC) = 1
