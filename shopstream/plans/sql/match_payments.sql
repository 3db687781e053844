-- Every pay/receipt pair on the trimmed tx id with pay - 5 s <= receipt <= pay + 5 s.
WITH p AS (
    SELECT seq, order_id, trim(tx_id) AS tx_id, event_time AS t FROM order_log
    WHERE trim(tx_id) IS NOT NULL AND trim(tx_id) <> ''
), r AS (
    SELECT seq, trim(tx_id) AS tx_id, pay_channel, event_time AS t FROM receipt_log
)
SELECT p.tx_id, p.order_id, p.seq AS pay_seq, make_timestamp(p.t * 1000000) AS pay_ts, r.seq AS receipt_seq,
       make_timestamp(r.t * 1000000) AS receipt_ts, r.pay_channel
FROM p JOIN r ON p.tx_id = r.tx_id AND r.t BETWEEN p.t - 5 AND p.t + 5
