SELECT l_orderkey, l_linenumber, l_partkey, l_quantity, l_shipdate, coalesce(
    CASE WHEN row_number() OVER (
        PARTITION BY l_orderkey, l_linenumber ORDER BY l_shipdate DESC, l_partkey DESC, l_quantity DESC
    ) > 1 THEN 'duplicate:l_orderkey,l_linenumber' END,
    nullif(concat_ws(',',
        CASE WHEN l_linenumber IS NULL THEN 'null_l_linenumber' END,
        CASE WHEN l_partkey IS NULL THEN 'null_l_partkey' END,
        CASE WHEN l_shipdate IS NULL THEN 'null_l_shipdate' END,
        CASE WHEN l_quantity IS NULL OR l_quantity <= 0 THEN 'invalid_l_quantity' END
    ), ''),
    CASE WHEN l_orderkey NOT IN (SELECT o_orderkey FROM orders) THEN 'unknown_l_orderkey'
        WHEN l_partkey NOT IN (SELECT p_partkey FROM part) THEN 'unknown_l_partkey' END
) AS reject_reasons
FROM lineitem
