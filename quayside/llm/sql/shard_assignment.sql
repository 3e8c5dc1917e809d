-- All columns but text_crc32, for which DuckDB has no function.
SELECT doc_id, size, 'bytes' AS law, shard,
    row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot, NULL::INT AS grown_shard
FROM (
    SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 8 // (2 * sum(size) OVER ()))::INT AS shard
    FROM (SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents)
)
