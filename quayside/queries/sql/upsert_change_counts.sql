SELECT dataset, file_id, inserted_rows,
    count(*) FILTER (replaces IS NOT NULL AND replaces IS DISTINCT FROM content) AS changed_rows,
    count(*) FILTER (replaces IS NOT NULL AND replaces IS NOT DISTINCT FROM content) AS unchanged_rows,
    table_rows
FROM file_counts LEFT JOIN upserts USING (dataset, file_id)
GROUP BY ALL
