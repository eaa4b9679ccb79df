SELECT employee_id, dept_id, emp_code, full_name, hire_date, salary, valid_from AS last_changed_at,
    dept_code, dept_name, budget_usd AS dept_budget_usd
FROM snapshot_versions
JOIN employee_changes USING (seqno)
LEFT JOIN current_departments USING (dept_id)
WHERE source_table = 'ERP_EMPLOYEES' AND valid_to IS NULL
