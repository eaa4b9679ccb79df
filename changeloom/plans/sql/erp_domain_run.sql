SELECT run_month, dept_code, max(dept_name) AS dept_name,
    count(DISTINCT employee_id) AS employee_count, sum(gross_pay) AS total_gross_pay,
    sum(net_pay) AS total_net_pay
FROM current_payroll_lines
LEFT JOIN current_payroll_runs USING (run_id)
LEFT JOIN current_employees USING (employee_id)
LEFT JOIN current_departments USING (dept_id)
GROUP BY ALL
