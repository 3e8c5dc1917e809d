WITH files AS (
    SELECT dataset, file_id, count(*) AS row_count, count(*) FILTER (first_file < file_id) AS resent_rows,
        list(content ORDER BY content) AS whole
    FROM (SELECT *, min(file_id) OVER (PARTITION BY dataset, content) AS first_file FROM verdicts)
    GROUP BY ALL
)
SELECT dataset, file_id, row_count, resent_rows,
    nullif(min(file_id) OVER (PARTITION BY dataset, whole), file_id) AS copy_of_file_id
FROM files
