WITH lines AS (
    FROM current_by_run JOIN payroll_line_changes USING (seqno)
    WHERE source_table = 'ERP_PAYROLL_LINES'
    QUALIFY run_at = min(run_at) OVER (PARTITION BY line_id)
), months AS (
    FROM current_by_run JOIN payroll_run_changes USING (seqno)
    WHERE source_table = 'ERP_PAYROLL_RUNS'
), employees AS (
    FROM current_by_run JOIN employee_changes USING (seqno) WHERE source_table = 'ERP_EMPLOYEES'
), departments AS (
    FROM current_by_run JOIN department_changes USING (seqno) WHERE source_table = 'ERP_DEPARTMENTS'
)
SELECT run_month, dept_code, count(DISTINCT employee_id) AS employee_count,
    sum(gross_pay) AS total_gross_pay, sum(net_pay) AS total_net_pay, max(run_at) AS updated_at
FROM lines
LEFT JOIN months USING (run_at, run_id)
LEFT JOIN employees USING (run_at, employee_id)
LEFT JOIN departments USING (run_at, dept_id)
GROUP BY ALL
