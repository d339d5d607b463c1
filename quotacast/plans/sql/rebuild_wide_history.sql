WITH cells AS (
    SELECT region, bu, master_account_id, product, strftime(month_start, 'rev_%Y_%m') AS label, amount
    FROM (${named_facts})
)
SELECT region, bu, master_account_id, product, coalesce(COLUMNS('^rev_'), 0)
FROM cells PIVOT (sum(amount) FOR label IN (
    'rev_2016_01', 'rev_2016_02', 'rev_2016_03', 'rev_2016_04', 'rev_2016_05', 'rev_2016_06',
    'rev_2016_07', 'rev_2016_08', 'rev_2016_09', 'rev_2016_10', 'rev_2016_11', 'rev_2016_12',
    'rev_2017_01', 'rev_2017_02', 'rev_2017_03', 'rev_2017_04', 'rev_2017_05', 'rev_2017_06',
    'rev_2017_07', 'rev_2017_08', 'rev_2017_09', 'rev_2017_10', 'rev_2017_11', 'rev_2017_12'))
