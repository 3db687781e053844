-- Successes that end a series of 2 or more failures of one user, each row less than 2 s after the one before.
WITH l AS (
    SELECT seq, user_id, event_time AS t, trim(ip) AS ip, coalesce(trim(event_type), '') AS kind FROM login_log
), p AS (
    SELECT *, coalesce(lag(kind) OVER w = 'fail' AND t - lag(t) OVER w < 2, false) AS goes_on
    FROM l WINDOW w AS (PARTITION BY user_id ORDER BY t, seq)
), s AS (
    SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY user_id ORDER BY t, seq) AS series FROM p
)
SELECT any_value(seq) FILTER (WHERE kind = 'success') AS seq, user_id,
       make_timestamp(any_value(t) FILTER (WHERE kind = 'success') * 1000000) AS login_ts,
       any_value(ip) FILTER (WHERE kind = 'success') AS ip,
       make_timestamp(min(t) * 1000000) AS first_fail_ts, count(*) FILTER (WHERE kind = 'fail') AS fails,
       count(DISTINCT ip) FILTER (WHERE kind = 'fail') AS fail_ips
FROM s GROUP BY user_id, series
HAVING count(*) FILTER (WHERE kind = 'fail') >= 2 AND count(*) FILTER (WHERE kind = 'success') = 1
