SELECT * EXCLUDE (broken, reject_reasons),
    CASE WHEN reject_reasons = 'duplicate:order_id' THEN reject_reasons END AS reject_reasons
FROM screened_orders
