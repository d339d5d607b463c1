-- Holt's method for each row of "training", which has a list y and the weights alpha and beta.
-- The first pass runs the recurrence from a zero state (l, b), and without data from a unit level
-- (l1, b1) and a unit trend (l2, b2). Their errors give the least-squares start, which the second
-- pass replays.
WITH RECURSIVE
numbered AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM training),
response (id, y, a, ab, t, l, b, l1, b1, l2, b2) AS (
    SELECT id, y, alpha::DOUBLE, alpha::DOUBLE * beta, 1, 0e0, 0e0, 1e0, 0e0, 0e0, 1e0 FROM numbered
    UNION ALL
    SELECT id, y, a, ab, t + 1,
           l + b + a * (y[t] - l - b), b + ab * (y[t] - l - b),
           (1 - a) * (l1 + b1), b1 - ab * (l1 + b1),
           (1 - a) * (l2 + b2), b2 - ab * (l2 + b2)
    FROM response WHERE t < len(y)
),
moments AS (
    SELECT id, sum(u * u) AS uu, sum(u * v) AS uv, sum(v * v) AS vv, sum(u * e) AS ue, sum(v * e) AS ve
    FROM (SELECT id, y[t] - l - b AS e, l1 + b1 AS u, l2 + b2 AS v FROM response)
    GROUP BY id
),
started AS (
    SELECT numbered.*,
           (ue * vv - ve * uv) / (uu * vv - uv * uv) AS start_level,
           (ve * uu - ue * uv) / (uu * vv - uv * uv) AS start_trend
    FROM numbered JOIN moments USING (id)
),
replay (id, y, a, ab, t, l, b, errors, sse) AS (
    SELECT id, y, alpha::DOUBLE, alpha::DOUBLE * beta, 1, start_level, start_trend, []::DOUBLE[], 0e0 FROM started
    UNION ALL
    SELECT id, y, a, ab, t + 1, l + b + a * (y[t] - l - b), b + ab * (y[t] - l - b),
           list_append(errors, y[t] - l - b), sse + pow(y[t] - l - b, 2)
    FROM replay WHERE t <= len(y)
)
SELECT started.* EXCLUDE (id), l AS final_level, b AS final_trend, errors, sse, sqrt(sse / len(errors)) AS sigma,
       [l + h * b FOR h IN range(1, 13)] AS line,
       [greatest(l + h * b, 0) FOR h IN range(1, 13)] AS clamped
FROM started JOIN replay USING (id)
WHERE t > len(replay.y)
