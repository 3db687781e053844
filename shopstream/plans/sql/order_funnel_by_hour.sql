-- Orders per hour of their earliest create, by outcome.
WITH f AS (
    SELECT min(event_time) FILTER (WHERE trim(event_type) = 'create') AS c,
           min(event_time) FILTER (WHERE trim(event_type) = 'pay') AS p
    FROM order_log GROUP BY order_id
)
SELECT make_timestamp(c // 3600 * 3600000000) AS window_start, make_timestamp((c // 3600 + 1) * 3600000000) AS window_end,
       count(*) AS created, count(*) FILTER (WHERE p < c + 900) AS paid, count(*) FILTER (WHERE p >= c + 900) AS paid_late,
       count(*) FILTER (WHERE p IS NULL) AS timed_out
FROM f WHERE c IS NOT NULL GROUP BY c // 3600
