-- Matches of the event-order pattern per user and UTC day of the second failure.
WITH l AS (
    SELECT seq, user_id, event_time, trim(ip) AS ip, coalesce(trim(event_type) = 'fail', false) AS f FROM login_log
), n AS (
    SELECT *, lead(f) OVER w AS nf, lead(seq) OVER w AS ns, lead(event_time) OVER w AS nt, lead(ip) OVER w AS nip
    FROM l WINDOW w AS (PARTITION BY user_id ORDER BY event_time, seq)
), m AS (
    SELECT * FROM n WHERE f AND nf AND nt - event_time < 2
), d AS (
    SELECT *, make_timestamp(nt * 1000000)::DATE AS day FROM m
), ips AS (
    SELECT user_id, day, count(DISTINCT ip) AS ips
    FROM (SELECT user_id, day, ip FROM d UNION ALL SELECT user_id, day, nip FROM d) GROUP BY 1, 2
)
SELECT d.user_id, d.day, count(*)::BIGINT AS alerts, make_timestamp(min(nt) * 1000000) AS first_alert_ts,
       make_timestamp(max(nt) * 1000000) AS last_alert_ts, any_value(ips.ips)::BIGINT AS ips
FROM d JOIN ips USING (user_id, day) GROUP BY d.user_id, d.day
