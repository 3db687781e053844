-- Typed receipts, text trimmed, with a flag for missing fields.
SELECT seq, trim(tx_id) AS tx_id, trim(pay_channel) AS pay_channel, make_timestamp(event_time * 1000000) AS ts,
       (seq IS NOT NULL AND tx_id IS NOT NULL AND pay_channel IS NOT NULL AND event_time IS NOT NULL) AS valid
FROM receipt_log
