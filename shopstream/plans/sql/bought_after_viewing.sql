-- Per viewed item the 3 other items that most of its viewers bought at or after their first view of it.
WITH v AS (
    SELECT user_id, item_id, min(event_time) AS t FROM user_behavior WHERE trim(behavior) = 'pv' GROUP BY ALL
), p AS (
    SELECT v.item_id, b.item_id AS bought_item_id, count(DISTINCT user_id) AS buyers
    FROM v JOIN user_behavior b USING (user_id)
    WHERE trim(b.behavior) = 'buy' AND b.event_time >= v.t AND b.item_id <> v.item_id GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, bought_item_id) AS rank FROM p
)
SELECT item_id, rank, bought_item_id, buyers, (SELECT count(*) FROM v WHERE v.item_id = r.item_id) AS viewers
FROM r WHERE rank <= 3
