-- Typed order events: event type and tx id trimmed, empty tx id as NULL.
SELECT seq, order_id, trim(event_type) AS event_type, nullif(trim(tx_id), '') AS tx_id,
       make_timestamp(event_time * 1000000) AS ts,
       (order_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL) AS valid
FROM order_log
