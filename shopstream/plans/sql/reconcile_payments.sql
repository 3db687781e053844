-- Earliest pay and earliest receipt per tx id: matched within 5 s, else unmatched rows per side.
WITH p AS (
    SELECT seq, order_id, trim(tx_id) AS tx_id, event_time AS t FROM order_log
    WHERE trim(tx_id) IS NOT NULL AND trim(tx_id) <> ''
), r AS (
    SELECT seq, trim(tx_id) AS tx_id, pay_channel, event_time AS t FROM receipt_log
), kp AS (
    SELECT tx_id, arg_min(order_id, (t, seq)) AS order_id, min(t) AS t FROM p GROUP BY tx_id
), kr AS (
    SELECT tx_id, arg_min(pay_channel, (t, seq)) AS pay_channel, min(t) AS t FROM r GROUP BY tx_id
), b AS (
    SELECT coalesce(kp.tx_id, kr.tx_id) AS tx_id, kp.order_id, kp.t AS pt, kr.pay_channel, kr.t AS rt
    FROM kp FULL OUTER JOIN kr ON kp.tx_id = kr.tx_id
)
SELECT tx_id, order_id, make_timestamp(pt * 1000000) AS pay_ts, pay_channel, make_timestamp(rt * 1000000) AS receipt_ts,
       'matched' AS status FROM b WHERE abs(pt - rt) <= 5
UNION ALL
SELECT tx_id, order_id, make_timestamp(pt * 1000000), NULL, NULL, 'unmatched_pay' FROM b
WHERE pt IS NOT NULL AND (rt IS NULL OR abs(pt - rt) > 5)
UNION ALL
SELECT tx_id, NULL, NULL, pay_channel, make_timestamp(rt * 1000000), 'unmatched_receipt' FROM b
WHERE rt IS NOT NULL AND (pt IS NULL OR abs(pt - rt) > 5)
