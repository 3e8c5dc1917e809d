WITH versions AS (
    SELECT date, if(isfinite(total_amount), total_amount, 0) AS amount, file_id AS began,
        lead(file_id) OVER (PARTITION BY order_id ORDER BY file_id) AS ended
    FROM accepted_orders
),
states AS (
    SELECT file_id, date, amount,
        began < file_id AND coalesce(ended >= file_id, true) AS stored_before,
        began <= file_id AND coalesce(ended > file_id, true) AS stored_after
    FROM (SELECT began AS file_id, date FROM versions UNION SELECT ended, date FROM versions WHERE ended IS NOT NULL)
    JOIN versions USING (date)
)
SELECT file_id, date,
    count(*) FILTER (stored_before) AS orders_before, count(*) FILTER (stored_after) AS orders_after,
    sum(if(stored_before, amount, 0)) AS revenue_before, sum(if(stored_after, amount, 0)) AS revenue_after
FROM states
GROUP BY ALL
HAVING orders_before > 0
