-- A parsed line counts in a window only if the largest earlier event time (line order) is at most end + 60 s.
WITH s AS (
    SELECT line_no, line, string_split(line, ' ') AS f FROM access_log
), p AS (
    SELECT line_no, line, f,
           CASE WHEN len(f) >= 7 THEN try_strptime(trim(f[4], ' ' || chr(9)), '%d/%m/%Y:%H:%M:%S') END AS t
    FROM s
), parsed AS (
    SELECT line_no, t, trim(f[7], ' ' || chr(9)) AS url FROM p WHERE t IS NOT NULL
), m AS (
    SELECT url, t, max(t) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
    FROM parsed
), w AS (
    SELECT url, floor(epoch_us(t) / 5000000)::BIGINT - o AS k, mx FROM m CROSS JOIN range(0, 120) AS r(o)
)
SELECT make_timestamp(k * 5000000) AS window_start, make_timestamp(k * 5000000 + 600000000) AS window_end,
       url, count(*)::BIGINT AS views
FROM w WHERE mx IS NULL OR epoch_us(mx) <= k * 5000000 + 600000000 + 60000000
GROUP BY k, url
