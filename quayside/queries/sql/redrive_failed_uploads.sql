-- source: uploads
WITH second_verdicts AS (
    SELECT file_id, id AS key, coalesce(own_fault, orphan_at_end) AS reject_reasons, 'order_items' AS dataset
    FROM linked_items
    UNION ALL
    SELECT file_id, key, reject_reasons, dataset FROM verdicts WHERE dataset <> 'order_items'
),
second_run AS (
    SELECT *, min(file_id) FILTER (reject_reasons IS NULL) OVER (PARTITION BY dataset, key) AS first_file
    FROM second_verdicts
    ANTI JOIN upserts USING (file_id)
    LEFT JOIN (SELECT DISTINCT dataset, key, true AS was_stored FROM upserts) USING (dataset, key)
)
SELECT
    file_id AS upload_id,
    dataset,
    CASE WHEN count(*) = count(reject_reasons) THEN 'no_valid_rows' ELSE 'loaded' END AS status,
    count(*) AS raw_rows,
    count(reject_reasons) AS rejected_rows,
    count(*) FILTER (reject_reasons IS NULL AND file_id = first_file AND was_stored IS NULL) AS inserted_rows,
    raw_rows - rejected_rows - inserted_rows AS updated_rows
FROM second_run
GROUP BY file_id, dataset
