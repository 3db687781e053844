-- Arrival order: a failure whose user's previous row (by seq) is a failure less than 2 s earlier (one-sided).
WITH l AS (
    SELECT seq, user_id, event_time, coalesce(trim(event_type) = 'fail', false) AS f FROM login_log
), p AS (
    SELECT *, lag(f) OVER w AS pf, lag(seq) OVER w AS ps, lag(event_time) OVER w AS pt
    FROM l WINDOW w AS (PARTITION BY user_id ORDER BY seq)
)
SELECT user_id, ps AS first_fail_seq, make_timestamp(pt * 1000000) AS first_fail_ts,
       seq AS last_fail_seq, make_timestamp(event_time * 1000000) AS last_fail_ts
FROM p WHERE f AND pf AND event_time < pt + 2
