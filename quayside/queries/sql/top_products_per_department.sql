SELECT department_id, (row_number() OVER (PARTITION BY department_id ORDER BY baskets DESC, product_id))::INT AS position,
    product_id, product_name, baskets AS orders
FROM curated_products JOIN product_baskets USING (product_id)
QUALIFY position <= 10
