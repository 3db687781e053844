-- Per UTC+8 day of a first view: new visitors, and how many of them have a view some days later.
WITH v AS (
    SELECT DISTINCT user_id, make_timestamp((event_time + 28800) * 1000000)::DATE AS day
    FROM user_behavior WHERE trim(behavior) = 'pv'
), f AS (
    SELECT user_id, min(day) AS first_day FROM v GROUP BY user_id
), n AS (
    SELECT first_day, count(*) AS new_visitors FROM f GROUP BY first_day
)
SELECT first_day, (day - first_day)::INTEGER AS days_later, any_value(new_visitors) AS new_visitors,
       count(*) AS visitors, count(*) / any_value(new_visitors) AS retention
FROM v JOIN f USING (user_id) JOIN n USING (first_day) GROUP BY first_day, day
