-- Top 3 items by views per 1-hour window sliding by 5 minutes, ties by item id.
WITH v AS (
    SELECT item_id, event_time FROM user_behavior WHERE trim(behavior) = 'pv'
), c AS (
    SELECT floor(event_time / 300)::BIGINT - o AS k, item_id, count(*) AS views
    FROM v CROSS JOIN range(0, 12) AS t(o) GROUP BY 1, 2
), r AS (
    SELECT k, item_id, views,
           row_number() OVER (PARTITION BY k ORDER BY views DESC, item_id) AS rank
    FROM c
)
SELECT make_timestamp(k * 300 * 1000000) AS window_start,
       make_timestamp((k * 300 + 3600) * 1000000) AS window_end,
       rank::BIGINT AS rank, item_id, views::BIGINT AS views
FROM r WHERE rank <= 3
