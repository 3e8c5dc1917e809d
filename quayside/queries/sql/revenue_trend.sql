WITH daily AS (SELECT date, sum(if(isfinite(total_amount), total_amount, 0)) AS revenue FROM curated_orders GROUP BY ALL)
SELECT
    date,
    revenue,
    (SELECT sum(revenue) FROM daily WHERE date BETWEEN today.date - 6 AND today.date) / 7 AS mean_7_days,
    (SELECT sum(revenue) FROM daily WHERE date BETWEEN date_trunc('month', today.date) AND today.date) AS month_to_date,
    revenue / (SELECT nullif(revenue, 0) FROM daily WHERE date = today.date - 7) AS week_ratio
FROM daily AS today
