SELECT * EXCLUDE (broken)
    REPLACE (try_cast(order_timestamp AS TIMESTAMP) AS order_timestamp, try_cast(date AS DATE) AS date)
FROM checked_orders
WHERE broken IS NULL
