-- The raw rows of the CSV uploads, with the upload's id as file_id.
uploads AS (
    SELECT *, nullif(regexp_extract(object_key, '^raw/(products|orders|order_items)/', 1), '') AS dataset
    FROM csv_uploads
),
all_lines AS (
    SELECT upload_id, dataset, unnest(lines) AS line, generate_subscripts(lines, 1)::BIGINT AS line_no
    FROM (SELECT *, string_split_regex(content, '\r?\n') AS lines FROM uploads WHERE dataset IS NOT NULL)
),
data_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:\\"|[^"])*"|[^,]*),', 1),
        lambda cell: nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '\"', '"') ELSE cell END, '')
    ) AS cells
    FROM all_lines
    WHERE trim(line, ' ') <> ''
    QUALIFY line_no > min(line_no) OVER (PARTITION BY upload_id)
),
typed_lines AS (
    SELECT
        *,
        list_transform(cells, lambda cell: CASE
            WHEN regexp_full_match(cell, '[+-]?\d+') THEN try_cast(cell AS BIGINT) END) AS whole,
        list_transform(cells, lambda cell: CASE
            WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')
            THEN try_cast(cell AS DOUBLE) END) AS amounts
    FROM data_lines
),
product_rows AS (
    SELECT whole[1] AS product_id, whole[2] AS department_id, cells[3] AS department, cells[4] AS product_name,
        upload_id AS file_id
    FROM typed_lines WHERE dataset = 'products'
),
order_rows AS (
    SELECT try_cast(whole[1] AS INT) AS order_num, whole[2] AS order_id, whole[3] AS user_id,
        cells[4] AS order_timestamp, amounts[5] AS total_amount, cells[6] AS date, upload_id AS file_id
    FROM typed_lines WHERE dataset = 'orders'
),
item_rows AS (
    SELECT whole[1] AS id, whole[2] AS order_id, whole[3] AS user_id,
        try_cast(whole[4] AS INT) AS days_since_prior_order, whole[5] AS product_id,
        try_cast(whole[6] AS INT) AS add_to_cart_order, try_cast(whole[7] AS INT) AS reordered,
        cells[8] AS order_timestamp, cells[9] AS date, upload_id AS file_id
    FROM typed_lines WHERE dataset = 'order_items'
)
