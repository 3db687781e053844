-- One text report per window listing its top 5 URLs.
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
), r AS (
    SELECT k, url, views, row_number() OVER (PARTITION BY k ORDER BY views DESC, url COLLATE "binary") AS rank
    FROM c QUALIFY rank <= 5
)
SELECT make_timestamp(k * 5000000 + 600000000) AS window_end,
       'window end: ' || strftime(make_timestamp(k * 5000000 + 600000000), '%Y-%m-%d %H:%M:%S') || chr(10)
       || string_agg('No' || rank || ': url=' || url || ' views=' || views, chr(10) ORDER BY rank)
       || chr(10) || repeat('=', 32) AS report
FROM r GROUP BY k
