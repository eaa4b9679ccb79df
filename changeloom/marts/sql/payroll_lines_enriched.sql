SELECT line_id, run_id, employee_id, gross_pay, net_pay, run_month, status AS run_status, emp_code,
    full_name AS employee_name, dept_id, dept_code, dept_name
FROM current_payroll_lines
LEFT JOIN current_payroll_runs USING (run_id)
LEFT JOIN current_employees USING (employee_id)
LEFT JOIN current_departments USING (dept_id)
