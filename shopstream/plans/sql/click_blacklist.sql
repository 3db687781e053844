-- The 101st click of each user, ad and UTC day.
SELECT user_id, ad_id, make_timestamp(event_time * 1000000)::DATE AS day, seq,
       make_timestamp(event_time * 1000000) AS ts, 'Click over 100 times today.' AS message
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, floor(event_time / 86400) ORDER BY event_time, seq) AS rn
    FROM ad_click_log) WHERE rn = 101
