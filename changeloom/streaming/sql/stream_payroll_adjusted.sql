SELECT run_id, run_month, count(l.op) AS line_changes,
    if(count(l.op) > 0, 'Adjusted', r.status) AS status
FROM current_payroll_runs r LEFT JOIN payroll_line_changes l USING (run_id)
GROUP BY run_id, run_month, r.status
