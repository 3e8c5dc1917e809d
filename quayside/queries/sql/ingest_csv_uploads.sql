-- source: uploads
SELECT
    upload_id,
    uploads.dataset,
    CASE WHEN uploads.dataset IS NULL THEN 'unknown_dataset'
        WHEN counts.raw_rows IS NULL THEN 'no_rows'
        WHEN counts.raw_rows = counts.rejected_rows THEN 'no_valid_rows'
        ELSE 'loaded' END AS status,
    coalesce(counts.raw_rows, 0) AS raw_rows,
    coalesce(counts.rejected_rows, 0) AS rejected_rows,
    coalesce(counts.inserted_rows, 0) AS inserted_rows,
    coalesce(counts.raw_rows - counts.rejected_rows - counts.inserted_rows, 0) AS updated_rows
FROM uploads LEFT JOIN file_counts AS counts ON file_id = upload_id
