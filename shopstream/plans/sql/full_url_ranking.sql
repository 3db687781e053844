-- Every URL ranked per 10-minute/5-second window by requests, ties by URL code points.
WITH s AS (
    SELECT line_no, line, string_split(line, ' ') AS f FROM access_log
), p AS (
    SELECT line_no, line, f,
           CASE WHEN len(f) >= 7 THEN try_strptime(trim(f[4], ' ' || chr(9)), '%d/%m/%Y:%H:%M:%S') END AS t
    FROM s
), parsed AS (
    SELECT line_no, t, trim(f[7], ' ' || chr(9)) AS url FROM p WHERE t IS NOT NULL
), c AS (
    SELECT floor(epoch_us(t) / 5000000)::BIGINT - o AS k, url, count(*) AS views
    FROM parsed CROSS JOIN range(0, 120) AS r(o) GROUP BY 1, 2
)
SELECT make_timestamp(k * 5000000) AS window_start, make_timestamp(k * 5000000 + 600000000) AS window_end,
       row_number() OVER (PARTITION BY k ORDER BY views DESC, url COLLATE "binary")::BIGINT AS rank,
       url, views::BIGINT AS views
FROM c
