SELECT bu_region_id, month_start, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       sum(amount * copies) AS revenue_before, sum(amount) AS revenue_after
FROM (SELECT *, count(*) AS copies FROM (${facts}) GROUP BY ALL)
GROUP BY ALL
