-- Each group's goal after the goal sheets.
WITH uploads AS (FROM goal_sheets),
latest AS (
    SELECT fields[1] AS sheet_region, fields[2] AS sheet_bu, try_cast(fields[3] AS DOUBLE) AS amount, sheet_id
    FROM (${csv_lines})
    WHERE header = ['Region', 'BU', 'Rev_2018_To_Be_Allocated'] AND len(fields) = 3
      AND fields[1] != '' AND fields[2] != '' AND regexp_full_match(fields[3], '-?\d+(\.\d+)?')
    QUALIFY row_number()
        OVER (PARTITION BY fields[1], fields[2] ORDER BY uploaded_at DESC, sheet_id DESC, line_no DESC) = 1
)
SELECT coalesce(sheet_region, goal_region) AS region, coalesce(sheet_bu, goal_bu) AS bu,
       coalesce(amount, listed_goal) AS rev_2018_to_be_allocated, sheet_id,
       CASE WHEN sheet_id IS NULL THEN 'kept' WHEN goal_rows IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM latest FULL JOIN (${goals}) ON sheet_region = goal_region AND sheet_bu = goal_bu
