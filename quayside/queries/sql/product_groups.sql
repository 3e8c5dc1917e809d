WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS source, unnest([product_b, product_a]) AS target
    FROM pair_baskets AS pair
    JOIN product_baskets AS a ON a.product_id = product_a
    JOIN product_baskets AS b ON b.product_id = product_b
    WHERE pair.baskets >= 3 AND pair.baskets * 10 >= a.baskets + b.baskets - pair.baskets
),
reachable (product_id, other) AS (
    SELECT product_id, product_id FROM product_baskets
    UNION
    SELECT product_id, target FROM reachable JOIN links ON source = other
)
SELECT product_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
