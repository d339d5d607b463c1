WITH training AS (SELECT *, revenue[1:24] AS y, 0.3 AS alpha, 0.1 AS beta FROM (${fact_series})),
months AS (
    SELECT bu_region_id, list_max([abs(amount) FOR amount IN y]) <= 1e-6 AS unseen,
           unnest(range(1, 7))::INT AS horizon, unnest(clamped[1:6]) AS expected, unnest(revenue[25:30]) AS booked
    FROM (${holt_fit})
)
SELECT bu_region_id, horizon, sum(expected) AS forecast, sum(booked) AS actual,
       sum(abs(expected - booked)) AS abs_error,
       sum(if(unseen, booked, 0)) AS unforeseen,
       CASE WHEN sum(abs(booked)) >= 0.005 THEN abs_error / sum(abs(booked)) END AS wape
FROM months
GROUP BY bu_region_id, horizon
