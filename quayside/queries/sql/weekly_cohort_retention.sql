WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', date)::DATE AS week,
        date_trunc('week', min(date) OVER (PARTITION BY user_id))::DATE AS cohort_week
    FROM curated_orders
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(*) AS active_users, cohort_users,
    count(*) / cohort_users AS retention
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_users
