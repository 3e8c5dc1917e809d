SELECT product_id, department_id, department, usual_department,
    lower(trim(department, ' ')) = lower(trim(usual_department, ' ')) AS spelling_only
FROM curated_products
JOIN (
    SELECT department_id, department AS usual_department FROM curated_products GROUP BY department_id, department
    QUALIFY row_number() OVER (PARTITION BY department_id ORDER BY count(*) DESC, department) = 1
) USING (department_id)
WHERE department <> usual_department
