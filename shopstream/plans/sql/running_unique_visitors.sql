-- After each view, distinct users whose first view in the hour is at or before its time.
WITH v AS (
    SELECT floor(event_time / 3600)::BIGINT AS h, user_id, event_time
    FROM user_behavior WHERE trim(behavior) = 'pv'
), firsts AS (
    SELECT h, user_id, min(event_time) AS t0 FROM v GROUP BY h, user_id
)
SELECT make_timestamp(v.h * 3600 * 1000000) AS window_start,
       make_timestamp((v.h + 1) * 3600 * 1000000) AS window_end,
       v.user_id, make_timestamp(v.event_time * 1000000) AS ts,
       (SELECT count(*) FROM firsts f WHERE f.h = v.h AND f.t0 <= v.event_time)::BIGINT AS visitors
FROM v
