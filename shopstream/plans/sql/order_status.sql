-- Earliest create and pay per order and the four-way outcome.
WITH f AS (
    SELECT order_id, min(event_time) FILTER (WHERE trim(event_type) = 'create') AS c,
           min(event_time) FILTER (WHERE trim(event_type) = 'pay') AS p
    FROM order_log GROUP BY order_id
), s AS (
    SELECT order_id, make_timestamp(c * 1000000) AS create_ts, make_timestamp(p * 1000000) AS pay_ts,
           CASE WHEN c IS NULL THEN 'pay_without_create' WHEN p IS NULL THEN 'timeout'
                WHEN p < c + 900 THEN 'paid' ELSE 'paid_late' END AS status
    FROM f WHERE c IS NOT NULL OR p IS NOT NULL
)
SELECT * FROM s
