-- Events and distinct users per tumbling UTC hour and trimmed behavior (NULL its own group).
SELECT make_timestamp(h * 3600 * 1000000) AS window_start,
       make_timestamp((h + 1) * 3600 * 1000000) AS window_end,
       behavior, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users
FROM (SELECT floor(event_time / 3600)::BIGINT AS h, trim(behavior) AS behavior, user_id FROM user_behavior)
GROUP BY h, behavior
