SELECT line_id, run_id, employee_id, gross_pay, net_pay, run_month, run_status, loaded_at
FROM payroll_line_changes
LEFT JOIN (
    SELECT run_id, run_month, status AS run_status FROM payroll_run_changes
    QUALIFY 1 = row_number() OVER (PARTITION BY run_id ORDER BY loaded_at DESC, seqno DESC)
) USING (run_id)
WHERE op IS DISTINCT FROM 'D'
QUALIFY 1 = row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC, seqno DESC)
