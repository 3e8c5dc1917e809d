SELECT pair.*, pair.baskets / a.baskets AS confidence,
    confidence / (b.baskets / (SELECT count(DISTINCT order_id) FROM basket_contents)) AS lift
FROM pair_baskets AS pair
JOIN product_baskets AS a ON a.product_id = product_a
JOIN product_baskets AS b ON b.product_id = product_b
WHERE pair.baskets >= 5
