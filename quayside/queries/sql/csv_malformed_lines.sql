-- source: uploads
WITH numeric_columns (dataset, place, name, kind) AS (VALUES
    ('products', 1, 'product_id', 'bigint'), ('products', 2, 'department_id', 'bigint'),
    ('orders', 1, 'order_num', 'int'), ('orders', 2, 'order_id', 'bigint'), ('orders', 3, 'user_id', 'bigint'),
    ('orders', 5, 'total_amount', 'double'),
    ('order_items', 1, 'id', 'bigint'), ('order_items', 2, 'order_id', 'bigint'),
    ('order_items', 3, 'user_id', 'bigint'), ('order_items', 4, 'days_since_prior_order', 'int'),
    ('order_items', 5, 'product_id', 'bigint'), ('order_items', 6, 'add_to_cart_order', 'int'),
    ('order_items', 7, 'reordered', 'int')
),
misfits AS (
    SELECT upload_id, line_no, arg_min(name, place) AS name
    FROM typed_lines JOIN numeric_columns USING (dataset)
    WHERE cells[place] IS NOT NULL AND CASE kind
        WHEN 'double' THEN amounts[place] IS NULL
        WHEN 'bigint' THEN whole[place] IS NULL
        ELSE try_cast(whole[place] AS INT) IS NULL END
    GROUP BY ALL
),
measured AS (
    SELECT *, len(cells) - CASE dataset WHEN 'products' THEN 4 WHEN 'orders' THEN 6 ELSE 9 END AS surplus
    FROM typed_lines LEFT JOIN misfits USING (upload_id, line_no)
)
SELECT upload_id, line_no, dataset,
    CASE WHEN surplus < 0 THEN 'too_few_cells' WHEN surplus > 0 THEN 'too_many_cells' ELSE 'bad_type' END AS problem,
    CASE WHEN surplus = 0 THEN name END AS bad_column,
    line
FROM measured
WHERE surplus <> 0 OR name IS NOT NULL
