SELECT department, count(*) AS n FROM curated_products GROUP BY ALL ORDER BY n DESC, department
