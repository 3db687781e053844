-- One row per UTC+8 day: traffic, clicks over the daily cap, login attacks, orders, unmatched pays and sales.
WITH obj AS (
    SELECT msg_offset, msg_partition, payload FROM sub_order_msgs
    WHERE coalesce(json_valid(payload), false) AND json_type(payload) = 'OBJECT'
), ok AS (
    SELECT * FROM obj
    WHERE coalesce(json_type(payload, '$.orderId') IN ('BIGINT', 'UBIGINT'), false)
          AND coalesce(json_type(payload, '$.subOrderId') IN ('BIGINT', 'UBIGINT'), false)
          AND coalesce(json_type(payload, '$.siteId') IN ('BIGINT', 'UBIGINT'), false)
          AND coalesce(json_type(payload, '$.price') IN ('BIGINT', 'UBIGINT'), false)
          AND coalesce(json_type(payload, '$.quantity') IN ('BIGINT', 'UBIGINT'), false)
          AND coalesce(json_type(payload, '$.timestamp') IN ('BIGINT', 'UBIGINT'), false)
), e AS (
    SELECT event_time AS t, 'view' AS kind, user_id, 0 AS amount FROM user_behavior WHERE trim(behavior) = 'pv'
    UNION ALL
    SELECT event_time, 'dropped', NULL, 0 FROM (SELECT event_time, row_number() OVER (
        PARTITION BY user_id, ad_id, floor(event_time / 86400) ORDER BY event_time, seq) AS n FROM ad_click_log) WHERE n > 100
    UNION ALL
    SELECT next_t, 'alert', NULL, 0 FROM (
        SELECT event_time AS t, trim(event_type) = 'fail' AS f, lead(f) OVER w AS next_f, lead(event_time) OVER w AS next_t
        FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY event_time, seq)) WHERE f AND next_f AND next_t - t < 2
    UNION ALL
    SELECT c, CASE WHEN p < c + 900 THEN 'paid' ELSE 'created' END, NULL, 0 FROM (
        SELECT min(event_time) FILTER (WHERE trim(event_type) = 'create') AS c,
               min(event_time) FILTER (WHERE trim(event_type) = 'pay') AS p FROM order_log GROUP BY order_id) WHERE c IS NOT NULL
    UNION ALL
    SELECT p.t, 'unmatched', NULL, 0 FROM
        (SELECT trim(tx_id) AS tx, min(event_time) AS t FROM order_log WHERE trim(tx_id) <> '' GROUP BY tx) p
        LEFT JOIN (SELECT trim(tx_id) AS tx, min(event_time) AS t FROM receipt_log GROUP BY tx) r ON p.tx = r.tx
    WHERE r.t IS NULL OR abs(p.t - r.t) > 5
    UNION ALL
    SELECT floor(json_extract(payload, '$.timestamp')::BIGINT / 1000), 'sale', NULL,
           json_extract(payload, '$.price')::BIGINT * json_extract(payload, '$.quantity')::BIGINT FROM ok
)
SELECT make_timestamp((t::BIGINT + 28800) * 1000000)::DATE AS day, count(*) FILTER (WHERE kind = 'view') AS page_views,
       count(DISTINCT user_id) AS visitors, count(*) FILTER (WHERE kind = 'dropped') AS dropped_clicks,
       count(*) FILTER (WHERE kind = 'alert') AS login_alerts, count(*) FILTER (WHERE kind IN ('paid', 'created')) AS orders_created,
       count(*) FILTER (WHERE kind = 'paid') AS orders_paid, count(*) FILTER (WHERE kind = 'unmatched') AS unmatched_pays,
       sum(amount)::BIGINT AS gmv
FROM e GROUP BY day
