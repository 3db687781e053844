-- One text report per window: header line, one line per rank (top 3), a rule of 32 '='.
WITH v AS (
    SELECT item_id, event_time FROM user_behavior WHERE trim(behavior) = 'pv'
), c AS (
    SELECT floor(event_time / 300)::BIGINT - o AS k, item_id, count(*) AS views
    FROM v CROSS JOIN range(0, 12) AS t(o) GROUP BY 1, 2
), r AS (
    SELECT k, item_id, views,
           row_number() OVER (PARTITION BY k ORDER BY views DESC, item_id) AS rank
    FROM c QUALIFY rank <= 3
)
SELECT make_timestamp((k * 300 + 3600) * 1000000) AS window_end,
       'window end: ' || strftime(make_timestamp((k * 300 + 3600) * 1000000), '%Y-%m-%d %H:%M:%S') || chr(10)
       || string_agg('No' || rank || ': item_id=' || item_id || ' views=' || views, chr(10) ORDER BY rank)
       || chr(10) || repeat('=', 32) AS report
FROM r GROUP BY k
