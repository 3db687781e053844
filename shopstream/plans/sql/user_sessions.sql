-- Visits per user: an action 1800 s or more after the user's previous one starts a new session.
WITH a AS (
    SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS before FROM user_behavior
), s AS (
    SELECT *, count(*) FILTER (WHERE before IS NULL OR event_time - before >= 1800)
              OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM a
)
SELECT user_id, make_timestamp(min(event_time) * 1000000) AS session_start,
       make_timestamp(max(event_time) * 1000000) AS session_end, count(*) AS actions, count(DISTINCT item_id) AS items,
       count(*) FILTER (WHERE trim(behavior) = 'pv') AS views, count(*) FILTER (WHERE trim(behavior) = 'buy') AS buys
FROM s GROUP BY user_id, visit
