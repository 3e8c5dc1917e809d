SELECT date, count(*) AS orders, sum(total_amount) AS revenue FROM curated_orders GROUP BY ALL ORDER BY date
