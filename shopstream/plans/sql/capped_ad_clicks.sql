-- First 100 clicks per user, ad and UTC day, by event time then seq; values as stored.
SELECT seq, user_id, ad_id, province, city, make_timestamp(event_time * 1000000) AS ts
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, floor(event_time / 86400) ORDER BY event_time, seq) AS rn
    FROM ad_click_log) WHERE rn <= 100
