WITH lines AS (
    SELECT *, trim(line, e' \t\r') AS bare
    FROM (
        SELECT doc_id, source, md5(text) AS page, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, string_split(text, e'\n') AS parts FROM documents)
    )
),
sites AS (SELECT source, count(*) AS pages FROM (SELECT DISTINCT source, text FROM documents) GROUP BY source),
judged AS (
    SELECT doc_id, line, place,
        count(DISTINCT page) OVER (PARTITION BY lines.source, bare) AS holders,
        bare <> '' AND holders >= 5 AND holders / pages > 0.01 AS is_boilerplate
    FROM lines JOIN sites ON lines.source IS NOT DISTINCT FROM sites.source
),
rebuilt AS (
    SELECT doc_id,
        coalesce(string_agg(line, e'\n' ORDER BY place) FILTER (NOT is_boilerplate), '') AS text,
        count(*) FILTER (is_boilerplate) AS removed
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, rebuilt.text, coalesce(removed, 0) AS removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
