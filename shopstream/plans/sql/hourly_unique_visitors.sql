-- Distinct users with a page view per tumbling UTC hour.
SELECT make_timestamp(h * 3600 * 1000000) AS window_start,
       make_timestamp((h + 1) * 3600 * 1000000) AS window_end,
       count(DISTINCT user_id)::BIGINT AS visitors
FROM (SELECT floor(event_time / 3600)::BIGINT AS h, user_id FROM user_behavior WHERE trim(behavior) = 'pv')
GROUP BY h
