-- Order outcomes with the first pay's tx id and the earliest receipt of that id within 5 s of the pay.
WITH f AS (
    SELECT order_id, min(event_time) FILTER (WHERE trim(event_type) = 'create') AS c,
           min(event_time) FILTER (WHERE trim(event_type) = 'pay') AS p
    FROM order_log GROUP BY order_id
), s AS (
    SELECT order_id, make_timestamp(c * 1000000) AS create_ts, make_timestamp(p * 1000000) AS pay_ts,
           CASE WHEN c IS NULL THEN 'pay_without_create' WHEN p IS NULL THEN 'timeout'
                WHEN p < c + 900 THEN 'paid' ELSE 'paid_late' END AS status
    FROM f WHERE c IS NOT NULL OR p IS NOT NULL
), fp AS (
    SELECT order_id, arg_min(nullif(trim(tx_id), ''), (event_time, seq)) AS tx_id, min(event_time) AS pt
    FROM order_log WHERE trim(event_type) = 'pay' GROUP BY order_id
), r AS (
    SELECT fp.order_id, min(rl.event_time) AS rt FROM fp JOIN receipt_log rl
      ON trim(rl.tx_id) = fp.tx_id AND rl.event_time BETWEEN fp.pt - 5 AND fp.pt + 5
    GROUP BY fp.order_id
)
SELECT s.order_id, s.create_ts, s.pay_ts, s.status, fp.tx_id, make_timestamp(r.rt * 1000000) AS receipt_ts,
       r.rt IS NOT NULL AS settled
FROM s LEFT JOIN fp USING (order_id) LEFT JOIN r USING (order_id)
