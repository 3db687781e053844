-- Typed clickstream: trimmed behavior, event timestamp, and whether all five fields are present.
SELECT user_id, item_id, category_id, trim(behavior) AS behavior,
       make_timestamp(event_time * 1000000) AS ts,
       (user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
        AND behavior IS NOT NULL AND event_time IS NOT NULL) AS valid
FROM user_behavior
