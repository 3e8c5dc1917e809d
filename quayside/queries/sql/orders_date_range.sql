SELECT * FROM curated_orders WHERE date BETWEEN '2026-02-02' AND '2026-02-08'
