-- Page views per tumbling UTC hour.
SELECT make_timestamp(h * 3600 * 1000000) AS window_start,
       make_timestamp((h + 1) * 3600 * 1000000) AS window_end,
       count(*)::BIGINT AS views
FROM (SELECT floor(event_time / 3600)::BIGINT AS h FROM user_behavior WHERE trim(behavior) = 'pv')
GROUP BY h
