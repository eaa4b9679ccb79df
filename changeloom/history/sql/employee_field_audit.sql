WITH images AS (
    SELECT *, coalesce(commit_ts, loaded_at) AS audit_ts,
        if(op = 'D', NULL, MAP {'FullName': full_name, 'Salary': salary::TEXT,
            'DeptId': dept_id::TEXT, 'HireDate': hire_date::TEXT}) AS new
    FROM employee_changes
), paired AS (
    SELECT *, lag(new) OVER (PARTITION BY employee_id ORDER BY commit_ts NULLS FIRST, seqno) AS old
    FROM images
)
SELECT seqno, field_name, employee_id, 'UPDATE' AS operation, old[field_name] AS old_value,
    new[field_name] AS new_value, audit_ts, audit_ts::DATE AS audit_date
FROM paired, unnest(map_keys(new)) AS fields (field_name)
WHERE old_value != new_value
UNION ALL
SELECT seqno, NULL, employee_id, if(new IS NULL, 'DELETE', 'INSERT'), NULL, NULL, audit_ts,
    audit_ts::DATE
FROM paired
WHERE old IS NULL OR new IS NULL
