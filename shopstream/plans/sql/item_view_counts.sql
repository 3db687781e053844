-- Page views per item in 1-hour windows sliding by 5 minutes (12 windows per view).
WITH v AS (
    SELECT item_id, event_time FROM user_behavior WHERE trim(behavior) = 'pv'
), w AS (
    SELECT item_id, floor(event_time / 300)::BIGINT - o AS k
    FROM v CROSS JOIN range(0, 12) AS t(o)
)
SELECT make_timestamp(k * 300 * 1000000) AS window_start,
       make_timestamp((k * 300 + 3600) * 1000000) AS window_end,
       item_id, count(*)::BIGINT AS views
FROM w GROUP BY k, item_id
