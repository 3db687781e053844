-- Per UTC day: clicks, passed and dropped by the cap, blacklisted pairs and distinct users.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, floor(event_time / 86400) ORDER BY event_time, seq) AS rn
    FROM ad_click_log)
SELECT make_timestamp(event_time * 1000000)::DATE AS day, count(*)::BIGINT AS clicks,
       count(*) FILTER (WHERE rn <= 100)::BIGINT AS passed_clicks,
       count(*) FILTER (WHERE rn > 100)::BIGINT AS dropped_clicks,
       count(*) FILTER (WHERE rn = 101)::BIGINT AS blacklisted_pairs,
       count(DISTINCT user_id) FILTER (WHERE rn = 101)::BIGINT AS blacklisted_users
FROM r GROUP BY 1
