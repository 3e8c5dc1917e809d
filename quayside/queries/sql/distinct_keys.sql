SELECT DISTINCT dataset AS parent, key FROM upserts WHERE dataset IN ('orders', 'products')
