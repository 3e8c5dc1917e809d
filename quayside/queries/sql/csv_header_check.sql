-- source: uploads
WITH layouts (dataset, expected) AS (VALUES
    ('products', ['product_id', 'department_id', 'department', 'product_name']),
    ('orders', ['order_num', 'order_id', 'user_id', 'order_timestamp', 'total_amount', 'date']),
    ('order_items', ['id', 'order_id', 'user_id', 'days_since_prior_order', 'product_id', 'add_to_cart_order',
        'reordered', 'order_timestamp', 'date'])
),
headers AS (
    SELECT upload_id, dataset, expected, list_filter(
        string_split_regex(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'), lambda line: trim(line, ' ') <> ''
    )[1] AS header
    FROM uploads JOIN layouts USING (dataset)
),
named AS (
    SELECT *, list_transform(
        regexp_extract_all(header || ',', '("(?:\\"|[^"])*"|[^,]*),', 1),
        lambda cell: translate(
            if(cell LIKE '"%"', cell[2:-2], cell), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ) AS names
    FROM headers
)
SELECT
    upload_id,
    dataset,
    CASE WHEN header IS NULL THEN 'empty'
        WHEN names = expected THEN 'match'
        WHEN list_sort(names) = list_sort(expected) THEN 'reordered'
        ELSE 'mismatch' END AS verdict,
    CASE WHEN header IS NOT NULL THEN coalesce(
        array_to_string(list_filter(expected, lambda name: NOT list_contains(names, name)), ','), '') END AS missing_columns,
    len(list_filter(names, lambda name: NOT list_contains(expected, name)))::INT AS extra_cells
FROM named
