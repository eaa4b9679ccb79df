SELECT call_id, run_id, if(status IS NULL, 'Not found', 'Closed') AS outcome,
    if(status IS NOT NULL AND row_number() OVER (PARTITION BY run_id ORDER BY call_id) > 1,
        'Closed', status) AS old_status
FROM proc_calls LEFT JOIN current_payroll_runs USING (run_id)
WHERE proc_name = 'close_run'
