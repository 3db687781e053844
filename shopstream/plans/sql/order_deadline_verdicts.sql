-- Per created order: deadline = earliest create + 15 min; paid when the earliest pay is before it.
WITH f AS (
    SELECT order_id, min(event_time) FILTER (WHERE trim(event_type) = 'create') AS c,
           min(event_time) FILTER (WHERE trim(event_type) = 'pay') AS p
    FROM order_log GROUP BY order_id
)
SELECT order_id, make_timestamp((c + 900) * 1000000) AS deadline,
       CASE WHEN p < c + 900 THEN 'paid' ELSE 'timeout' END AS status
FROM f WHERE c IS NOT NULL
