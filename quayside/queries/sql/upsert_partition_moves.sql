WITH versions AS (
    SELECT file_id, order_id, lag(date) OVER history AS old_date, date AS new_date, lead(file_id) OVER history AS ended
    FROM accepted_orders
    WINDOW history AS (PARTITION BY order_id ORDER BY file_id)
)
SELECT file_id, order_id, old_date, new_date, (
    SELECT count(*) FROM versions AS stored
    WHERE stored.new_date = move.old_date AND stored.file_id <= move.file_id AND coalesce(stored.ended > move.file_id, true)
) AS old_date_rows
FROM versions AS move
WHERE old_date <> new_date
