-- Per city (NULL its own group) and UTC+8 day: earliest name, distinct orders, sub-orders, quantity and price x quantity.
WITH obj AS (
    SELECT msg_offset, msg_partition, payload FROM sub_order_msgs
    WHERE coalesce(json_valid(payload), false) AND json_type(payload) = 'OBJECT'
), ok AS (
    SELECT * FROM obj
    WHERE coalesce(json_type(payload, '$.orderId') IN ('BIGINT', 'UBIGINT'), false)
          AND coalesce(json_type(payload, '$.subOrderId') IN ('BIGINT', 'UBIGINT'), false)
          AND coalesce(json_type(payload, '$.siteId') IN ('BIGINT', 'UBIGINT'), false)
          AND coalesce(json_type(payload, '$.price') IN ('BIGINT', 'UBIGINT'), false)
          AND coalesce(json_type(payload, '$.quantity') IN ('BIGINT', 'UBIGINT'), false)
          AND coalesce(json_type(payload, '$.timestamp') IN ('BIGINT', 'UBIGINT'), false)
), accepted AS (
    SELECT msg_offset, msg_partition,
           CASE WHEN json_type(payload, '$.userId') IN ('BIGINT', 'UBIGINT') THEN json_extract(payload, '$.userId')::BIGINT END AS user_id,
           CASE WHEN json_type(payload, '$.orderId') IN ('BIGINT', 'UBIGINT') THEN json_extract(payload, '$.orderId')::BIGINT END AS order_id,
           CASE WHEN json_type(payload, '$.subOrderId') IN ('BIGINT', 'UBIGINT') THEN json_extract(payload, '$.subOrderId')::BIGINT END AS sub_order_id,
           CASE WHEN json_type(payload, '$.siteId') IN ('BIGINT', 'UBIGINT') THEN json_extract(payload, '$.siteId')::BIGINT END AS site_id,
           CASE WHEN json_type(payload, '$.siteName') = 'VARCHAR' THEN json_extract_string(payload, '$.siteName') END AS site_name,
           CASE WHEN json_type(payload, '$.cityId') IN ('BIGINT', 'UBIGINT') THEN json_extract(payload, '$.cityId')::BIGINT END AS city_id,
           CASE WHEN json_type(payload, '$.cityName') = 'VARCHAR' THEN json_extract_string(payload, '$.cityName') END AS city_name,
           CASE WHEN json_type(payload, '$.warehouseId') IN ('BIGINT', 'UBIGINT') THEN json_extract(payload, '$.warehouseId')::BIGINT END AS warehouse_id,
           CASE WHEN json_type(payload, '$.merchandiseId') IN ('BIGINT', 'UBIGINT') THEN json_extract(payload, '$.merchandiseId')::BIGINT END AS merchandise_id,
           CASE WHEN json_type(payload, '$.price') IN ('BIGINT', 'UBIGINT') THEN json_extract(payload, '$.price')::BIGINT END AS price,
           CASE WHEN json_type(payload, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN json_extract(payload, '$.quantity')::BIGINT END AS quantity,
           CASE WHEN json_type(payload, '$.orderStatus') IN ('BIGINT', 'UBIGINT') THEN json_extract(payload, '$.orderStatus')::INTEGER END AS order_status,
           CASE WHEN json_type(payload, '$.isNewOrder') IN ('BIGINT', 'UBIGINT') THEN json_extract(payload, '$.isNewOrder')::INTEGER END AS is_new_order,
           make_timestamp(json_extract(payload, '$.timestamp')::BIGINT * 1000) AS ts
    FROM ok
), d AS (
    SELECT *, (make_timestamp(epoch_us(ts) + 28800000000))::DATE AS day FROM accepted
)
SELECT city_id, day, arg_min(city_name, (ts, msg_offset)) FILTER (WHERE city_name IS NOT NULL) AS city_name,
       count(DISTINCT order_id)::BIGINT AS orders, count(*)::BIGINT AS sub_orders,
       sum(quantity)::BIGINT AS quantity, sum(price * quantity)::BIGINT AS gmv
FROM d GROUP BY city_id, day
