-- From raw rows to broken rules (checked_), verdicts (screened_), upserted rows (accepted_) and tables (curated_).
real_times AS (
    SELECT order_timestamp AS text FROM (SELECT order_timestamp FROM order_rows UNION SELECT order_timestamp FROM item_rows)
    WHERE text NOT LIKE '0000%' AND strftime(try_strptime(text, '%Y-%m-%dT%H:%M:%S'), '%Y-%m-%dT%H:%M:%S') = text
        AND length(text) = 19
),
real_days AS (
    SELECT date AS text FROM (SELECT date FROM order_rows UNION SELECT date FROM item_rows)
    WHERE text NOT LIKE '0000%' AND strftime(try_strptime(text, '%Y-%m-%d'), '%Y-%m-%d') = text AND length(text) = 10
),
checked_products AS (
    SELECT *, nullif(concat_ws(',',
        CASE WHEN product_id IS NULL THEN 'null_product_id' END,
        CASE WHEN department_id IS NULL THEN 'null_department_id' END,
        CASE WHEN trim(coalesce(department, ''), ' ') = '' THEN 'blank_department' END,
        CASE WHEN trim(coalesce(product_name, ''), ' ') = '' THEN 'blank_product_name' END
    ), '') AS broken
    FROM product_rows
),
checked_orders AS (
    SELECT raw.*, nullif(concat_ws(',',
        CASE WHEN order_id IS NULL THEN 'null_order_id' END,
        CASE WHEN user_id IS NULL THEN 'null_user_id' END,
        CASE WHEN real_times.text IS NULL THEN 'invalid_order_timestamp' END,
        CASE WHEN real_days.text IS NULL THEN 'invalid_date' END,
        CASE WHEN total_amount IS NULL OR total_amount < 0 THEN 'negative_total_amount' END
    ), '') AS broken
    FROM order_rows AS raw
    LEFT JOIN real_times ON real_times.text = order_timestamp
    LEFT JOIN real_days ON real_days.text = date
),
checked_items AS (
    SELECT raw.*, nullif(concat_ws(',',
        CASE WHEN id IS NULL THEN 'null_id' END,
        CASE WHEN order_id IS NULL THEN 'null_order_id' END,
        CASE WHEN product_id IS NULL THEN 'null_product_id' END,
        CASE WHEN real_times.text IS NULL THEN 'invalid_order_timestamp' END,
        CASE WHEN real_days.text IS NULL THEN 'invalid_date' END,
        CASE WHEN add_to_cart_order IS NULL OR add_to_cart_order < 1 THEN 'invalid_add_to_cart_order' END,
        CASE WHEN reordered IS NULL OR reordered NOT IN (0, 1) THEN 'invalid_reordered' END,
        CASE WHEN days_since_prior_order < 0 THEN 'negative_days_since_prior_order' END
    ), '') AS broken
    FROM item_rows AS raw
    LEFT JOIN real_times ON real_times.text = order_timestamp
    LEFT JOIN real_days ON real_days.text = date
),
screened_products AS (
    SELECT *, CASE WHEN row_number() OVER rivals > 1 THEN 'duplicate:product_id' ELSE broken END AS reject_reasons
    FROM checked_products
    WINDOW rivals AS (PARTITION BY file_id, product_id ORDER BY department_id DESC, department DESC, product_name DESC)
),
screened_orders AS (
    SELECT *, CASE WHEN row_number() OVER rivals > 1 THEN 'duplicate:order_id' ELSE broken END AS reject_reasons
    FROM checked_orders
    WINDOW rivals AS (
        PARTITION BY file_id, order_id
        ORDER BY order_timestamp DESC, order_num DESC, user_id DESC, total_amount DESC, date DESC
    )
),
accepted_products AS (SELECT * EXCLUDE (broken, reject_reasons) FROM screened_products WHERE reject_reasons IS NULL),
accepted_orders AS (
    SELECT * EXCLUDE (broken, reject_reasons)
        REPLACE (try_cast(order_timestamp AS TIMESTAMP) AS order_timestamp, try_cast(date AS DATE) AS date)
    FROM screened_orders WHERE reject_reasons IS NULL
),
first_orders AS (SELECT order_id, min(file_id) AS order_file FROM accepted_orders GROUP BY ALL),
first_products AS (SELECT product_id, min(file_id) AS product_file FROM accepted_products GROUP BY ALL),
linked_items AS (
    SELECT
        checked_items.*,
        CASE WHEN row_number() OVER rivals > 1 THEN 'duplicate:id' ELSE broken END AS own_fault,
        CASE WHEN (SELECT min(order_file) FROM first_orders) < file_id AND coalesce(order_file >= file_id, true)
                THEN 'unknown_order_id'
            WHEN (SELECT min(product_file) FROM first_products) < file_id AND coalesce(product_file >= file_id, true)
                THEN 'unknown_product_id' END AS orphan_on_arrival,
        CASE WHEN EXISTS (FROM first_orders) AND order_file IS NULL THEN 'unknown_order_id'
            WHEN EXISTS (FROM first_products) AND product_file IS NULL THEN 'unknown_product_id' END AS orphan_at_end
    FROM checked_items
    LEFT JOIN first_orders USING (order_id)
    LEFT JOIN first_products USING (product_id)
    WINDOW rivals AS (
        PARTITION BY file_id, id
        ORDER BY order_timestamp DESC, order_id DESC, user_id DESC, days_since_prior_order DESC, product_id DESC,
            add_to_cart_order DESC, reordered DESC, date DESC
    )
),
screened_items AS (SELECT *, coalesce(own_fault, orphan_on_arrival) AS reject_reasons FROM linked_items),
accepted_items AS (
    SELECT * EXCLUDE (broken, own_fault, orphan_on_arrival, orphan_at_end, reject_reasons)
        REPLACE (try_cast(order_timestamp AS TIMESTAMP) AS order_timestamp, try_cast(date AS DATE) AS date)
    FROM screened_items WHERE reject_reasons IS NULL
),
curated_products AS (
    SELECT * EXCLUDE (file_id) FROM accepted_products QUALIFY file_id = max(file_id) OVER (PARTITION BY product_id)
),
curated_orders AS (
    SELECT * EXCLUDE (file_id) FROM accepted_orders QUALIFY file_id = max(file_id) OVER (PARTITION BY order_id)
),
curated_items AS (
    SELECT * EXCLUDE (file_id) FROM accepted_items QUALIFY file_id = max(file_id) OVER (PARTITION BY id)
),
-- All three datasets in one shape; `content` is equal exactly where all raw columns are.
verdicts AS (
    SELECT 'products' AS dataset, file_id, product_id AS key, reject_reasons,
        [product_id::TEXT, department_id::TEXT, department, product_name] AS content
    FROM screened_products
    UNION ALL
    SELECT 'orders', file_id, order_id, reject_reasons,
        [order_num::TEXT, order_id::TEXT, user_id::TEXT, order_timestamp, (total_amount + 0.0)::TEXT, date]
    FROM screened_orders
    UNION ALL
    SELECT 'order_items', file_id, id, reject_reasons,
        [id::TEXT, order_id::TEXT, user_id::TEXT, days_since_prior_order::TEXT, product_id::TEXT,
            add_to_cart_order::TEXT, reordered::TEXT, order_timestamp, date]
    FROM screened_items
),
upserts AS (
    SELECT *, lag(content) OVER versions AS replaces, lead(file_id) OVER versions AS replaced_in
    FROM verdicts WHERE reject_reasons IS NULL
    WINDOW versions AS (PARTITION BY dataset, key ORDER BY file_id)
),
file_counts AS (
    SELECT *, (sum(inserted_rows) OVER (PARTITION BY dataset ORDER BY file_id))::BIGINT AS table_rows
    FROM (
        SELECT dataset, file_id, count(*) AS raw_rows, count(reject_reasons) AS rejected_rows,
            (SELECT count(*) FROM upserts AS u
                WHERE u.dataset = v.dataset AND u.file_id = v.file_id AND replaces IS NULL) AS inserted_rows
        FROM verdicts AS v GROUP BY dataset, file_id
    )
),
basket_contents AS (SELECT DISTINCT order_id, product_id FROM curated_items),
product_baskets AS (SELECT product_id, count(*) AS baskets FROM basket_contents GROUP BY ALL),
pair_baskets AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
    FROM basket_contents AS a JOIN basket_contents AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
