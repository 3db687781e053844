-- Distinct bitmap offsets per tumbling UTC hour; offset = h*61 + char code over the decimal id, mod 2^29.
WITH v AS (
    SELECT floor(event_time / 3600)::BIGINT AS h,
           list_reduce(list_transform(string_split(user_id::VARCHAR, ''), lambda c: ascii(c)::BIGINT),
                       lambda acc, x: (acc * 61 + x) % 536870912, 0::BIGINT) AS off
    FROM user_behavior WHERE trim(behavior) = 'pv'
)
SELECT make_timestamp(h * 3600 * 1000000) AS window_start,
       make_timestamp((h + 1) * 3600 * 1000000) AS window_end,
       count(DISTINCT off)::BIGINT AS visitors
FROM v GROUP BY h
