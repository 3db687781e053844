-- Typed logins: ip and event type trimmed (case kept), with a flag for missing fields.
SELECT seq, user_id, trim(ip) AS ip, trim(event_type) AS event_type,
       make_timestamp(event_time * 1000000) AS ts,
       (seq IS NOT NULL AND user_id IS NOT NULL AND ip IS NOT NULL AND event_type IS NOT NULL
        AND event_time IS NOT NULL) AS valid
FROM login_log
