-- Passing clicks (cap 100 per user, ad, UTC day) per trimmed province, 1-hour windows sliding by 5 seconds.
SELECT make_timestamp(k * 5000000) AS window_start, make_timestamp(k * 5000000 + 3600000000) AS window_end,
       province, count(*)::BIGINT AS clicks
FROM (SELECT trim(province) AS province, floor(event_time / 5)::BIGINT - o AS k
      FROM (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, floor(event_time / 86400) ORDER BY event_time, seq) AS rn
    FROM ad_click_log) CROSS JOIN range(0, 720) AS r(o) WHERE rn <= 100)
GROUP BY k, province
