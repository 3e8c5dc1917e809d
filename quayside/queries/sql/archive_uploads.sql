-- source: uploads
WITH loaded AS (SELECT file_id FROM file_counts WHERE raw_rows > rejected_rows),
actions AS (
    SELECT object_key, upload_id, content, upload_id NOT IN (FROM loaded) AS stays FROM uploads
    UNION ALL
    SELECT 'archived/' || dataset || '/' || split_part(object_key, '/', -1), upload_id, content, true
    FROM uploads WHERE upload_id IN (FROM loaded)
)
SELECT object_key, upload_id, strlen(content) AS size_bytes, sha256(content) AS sha256
FROM actions
QUALIFY upload_id = max(upload_id) OVER (PARTITION BY object_key) AND stays
