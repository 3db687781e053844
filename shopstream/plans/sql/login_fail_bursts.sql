-- Walk each user's rows (time, then seq) through the burst state machine with a recursive CTE:
-- a failure opens [t, t+2); a row at or after the end closes it (alert if >= 2 failures);
-- a non-failure before the end cancels it; the end of the data closes an open period.
WITH RECURSIVE l AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY event_time, seq) AS rn,
           event_time AS t, coalesce(trim(event_type) = 'fail', false) AS f
    FROM login_log
), walk(user_id, rn, s, last_t, n, es, el, en) AS (
    SELECT DISTINCT user_id, 0::BIGINT, NULL::BIGINT, NULL::BIGINT, 0::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT FROM l
    UNION ALL
    SELECT w.user_id, l.rn,
           CASE WHEN w.n > 0 AND l.t < w.s + 2 AND l.f THEN w.s WHEN l.f THEN l.t END,
           CASE WHEN l.f THEN l.t END,
           CASE WHEN w.n > 0 AND l.t < w.s + 2 AND l.f THEN w.n + 1 WHEN l.f THEN 1 ELSE 0 END,
           CASE WHEN w.n >= 2 AND l.t >= w.s + 2 THEN w.s END,
           CASE WHEN w.n >= 2 AND l.t >= w.s + 2 THEN w.last_t END,
           CASE WHEN w.n >= 2 AND l.t >= w.s + 2 THEN w.n END
    FROM walk w JOIN l ON l.user_id = w.user_id AND l.rn = w.rn + 1
), last_rows AS (
    SELECT w.* FROM walk w JOIN (SELECT user_id, max(rn) AS rn FROM l GROUP BY 1) e USING (user_id, rn)
)
SELECT user_id, make_timestamp(es * 1000000) AS first_fail_ts, make_timestamp(el * 1000000) AS last_fail_ts,
       en AS fails
FROM walk WHERE es IS NOT NULL
UNION ALL
SELECT user_id, make_timestamp(s * 1000000), make_timestamp(last_t * 1000000), n
FROM last_rows WHERE n >= 2
