-- Typed ad clicks, names trimmed, with a flag for missing fields.
SELECT seq, user_id, ad_id, trim(province) AS province, trim(city) AS city,
       make_timestamp(event_time * 1000000) AS ts,
       (seq IS NOT NULL AND user_id IS NOT NULL AND ad_id IS NOT NULL AND province IS NOT NULL
        AND city IS NOT NULL AND event_time IS NOT NULL) AS valid
FROM ad_click_log
