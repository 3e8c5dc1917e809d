WITH worded AS (
    SELECT *, row_number() OVER () AS number, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
),
places AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (
        SELECT is_item, id, number, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM worded
    )
),
windows AS (SELECT id AS item_id, word, ahead AS wanted FROM places WHERE is_item AND len(ahead) = least(total, 10)),
hits AS (
    SELECT id, item_id, unnest(range(place, place + len(wanted))) AS hit
    FROM places JOIN windows USING (word)
    WHERE NOT is_item AND ahead[1:len(wanted)] = wanted
)
SELECT
    id AS doc_id,
    n_words,
    count(DISTINCT hit) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::TEXT, ',' ORDER BY item_id::TEXT), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM worded WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
