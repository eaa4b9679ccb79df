WITH staff AS (
    SELECT employee_id, emp_code, full_name, dept_code, salary, hire_date
    FROM current_employees JOIN current_departments USING (dept_id)
)
SELECT 1 AS report_no, row_number() OVER (ORDER BY salary, employee_id) AS row_no,
    * EXCLUDE (hire_date)
FROM staff
UNION ALL
SELECT 2, row_number() OVER (ORDER BY hire_date, employee_id), * EXCLUDE (hire_date)
FROM staff WHERE salary >= 60000
UNION ALL
SELECT 3, row_number() OVER (ORDER BY emp_code, employee_id), * EXCLUDE (hire_date)
FROM staff WHERE salary >= 90000
