-- Views, exact visitors and bitmap-offset visitors per tumbling UTC hour.
WITH v AS (
    SELECT floor(event_time / 3600)::BIGINT AS h, user_id,
           list_reduce(list_transform(string_split(user_id::VARCHAR, ''), lambda c: ascii(c)::BIGINT),
                       lambda acc, x: (acc * 61 + x) % 536870912, 0::BIGINT) AS off
    FROM user_behavior WHERE trim(behavior) = 'pv'
)
SELECT make_timestamp(h * 3600 * 1000000) AS window_start,
       make_timestamp((h + 1) * 3600 * 1000000) AS window_end,
       count(*)::BIGINT AS views, count(DISTINCT user_id)::BIGINT AS visitors,
       count(DISTINCT off)::BIGINT AS visitors_bitmap
FROM v GROUP BY h
