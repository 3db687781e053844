-- Earliest pay and earliest receipt per tx id, matched on the id alone.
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
SELECT tx_id,
       CASE WHEN pt IS NOT NULL THEN order_id END AS order_id, make_timestamp(pt * 1000000) AS pay_ts,
       CASE WHEN rt IS NOT NULL THEN pay_channel END AS pay_channel, make_timestamp(rt * 1000000) AS receipt_ts,
       CASE WHEN pt IS NOT NULL AND rt IS NOT NULL THEN 'matched' WHEN pt IS NOT NULL THEN 'unmatched_pay'
            ELSE 'unmatched_receipt' END AS status
FROM b
