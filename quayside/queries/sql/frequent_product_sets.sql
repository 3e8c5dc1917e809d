WITH needed AS (SELECT greatest(10, count(DISTINCT order_id) / 2000) FROM basket_contents),
ones AS (FROM basket_contents QUALIFY count(*) OVER (PARTITION BY product_id) >= (FROM needed)),
twos AS (
    SELECT order_id, [head.product_id, ones.product_id] AS ids FROM ones AS head JOIN ones USING (order_id)
    WHERE ones.product_id > head.product_id QUALIFY count(*) OVER (PARTITION BY ids) >= (FROM needed)
),
threes AS (
    SELECT order_id, list_append(twos.ids, product_id) AS ids FROM twos JOIN ones USING (order_id)
    WHERE product_id > twos.ids[-1] QUALIFY count(*) OVER (PARTITION BY twos.ids, product_id) >= (FROM needed)
),
fours AS (
    SELECT order_id, list_append(threes.ids, product_id) AS ids FROM threes JOIN ones USING (order_id)
    WHERE product_id > threes.ids[-1] QUALIFY count(*) OVER (PARTITION BY threes.ids, product_id) >= (FROM needed)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS baskets
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY ids
