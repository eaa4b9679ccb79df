SELECT seqno, employee_id::TEXT AS row_pk, if(op = 'U', 'UPDATE', 'INSERT') AS dml_action, emp_code,
    salary, dept_id,
    concat('{"EMP_CODE":', to_json(emp_code), ',"SALARY":', salary, ',"DEPT_ID":', dept_id, '}')
        AS new_payload
FROM employee_changes
WHERE op IS DISTINCT FROM 'D'
