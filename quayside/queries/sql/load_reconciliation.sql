WITH classes AS (
    SELECT dataset, file_id, regexp_extract(reject_reasons, '^duplicate|^unknown') AS class
    FROM verdicts WHERE reject_reasons IS NOT NULL
    UNION ALL
    SELECT dataset, file_id, if(replaced_in IS NULL, 'current', 'replaced') FROM upserts
)
SELECT dataset, file_id, count(*) AS raw_rows,
    count(*) FILTER (class = 'duplicate') AS duplicate_rows,
    count(*) FILTER (class = '') AS invalid_rows,
    count(*) FILTER (class = 'unknown') AS orphan_rows,
    count(*) FILTER (class = 'replaced') AS replaced_rows,
    count(*) FILTER (class = 'current') AS current_rows
FROM classes
GROUP BY ALL
