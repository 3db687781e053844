-- Event order (time, then seq): a failure whose next row is a failure less than 2 s later.
WITH l AS (
    SELECT seq, user_id, event_time, trim(ip) AS ip, coalesce(trim(event_type) = 'fail', false) AS f FROM login_log
), n AS (
    SELECT *, lead(f) OVER w AS nf, lead(seq) OVER w AS ns, lead(event_time) OVER w AS nt, lead(ip) OVER w AS nip
    FROM l WINDOW w AS (PARTITION BY user_id ORDER BY event_time, seq)
), m AS (
    SELECT * FROM n WHERE f AND nf AND nt - event_time < 2
)
SELECT user_id, seq AS first_fail_seq, make_timestamp(event_time * 1000000) AS first_fail_ts,
       ns AS last_fail_seq, make_timestamp(nt * 1000000) AS last_fail_ts
FROM m
