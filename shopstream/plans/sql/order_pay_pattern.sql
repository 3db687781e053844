-- Each create takes the first later pay of its order (time, then seq); paid if under 900 s later.
WITH o AS (
    SELECT seq, order_id, trim(event_type) AS et, event_time AS t FROM order_log
    WHERE trim(event_type) IN ('create', 'pay')
), m AS (
    SELECT c.seq, c.order_id, c.t,
           (SELECT p.t FROM o p WHERE p.et = 'pay' AND p.order_id = c.order_id
              AND (p.t > c.t OR (p.t = c.t AND p.seq > c.seq)) ORDER BY p.t, p.seq LIMIT 1) AS pt
    FROM o c WHERE c.et = 'create'
)
SELECT order_id, seq AS create_seq, make_timestamp(t * 1000000) AS create_ts,
       CASE WHEN pt - t < 900 THEN make_timestamp(pt * 1000000) END AS pay_ts,
       CASE WHEN pt - t < 900 THEN 'paid' ELSE 'timeout' END AS status
FROM m
