-- Definitions that every expected-result statement may use. DuckDB skips the unused ones.
WITH
envelope_fields (source_table, field_no, field, kind, role) AS (VALUES
    ('ERP_DEPARTMENTS', 1, 'DeptId', 'id', 'marker'),
    ('ERP_DEPARTMENTS', 2, 'DeptCode', 'text', 'marker'),
    ('ERP_DEPARTMENTS', 3, 'DeptName', 'text', 'required'),
    ('ERP_DEPARTMENTS', 4, 'BudgetUsd', 'dollars', 'required'),
    ('ERP_EMPLOYEES', 1, 'EmployeeId', 'id', 'marker'),
    ('ERP_EMPLOYEES', 2, 'DeptId', 'id', 'required'),
    ('ERP_EMPLOYEES', 3, 'EmpCode', 'text', 'marker'),
    ('ERP_EMPLOYEES', 4, 'FullName', 'text', 'required'),
    ('ERP_EMPLOYEES', 5, 'HireDate', 'date', 'required'),
    ('ERP_EMPLOYEES', 6, 'Salary', 'money', 'required'),
    ('ERP_PAYROLL_RUNS', 1, 'RunId', 'id', 'marker'),
    ('ERP_PAYROLL_RUNS', 2, 'RunMonth', 'text', 'marker'),
    ('ERP_PAYROLL_RUNS', 3, 'Status', 'text', 'required'),
    ('ERP_PAYROLL_RUNS', 4, 'CreatedAt', 'time', 'optional'),
    ('ERP_PAYROLL_LINES', 1, 'LineId', 'id', 'marker'),
    ('ERP_PAYROLL_LINES', 2, 'RunId', 'id', 'marker'),
    ('ERP_PAYROLL_LINES', 3, 'EmployeeId', 'id', 'required'),
    ('ERP_PAYROLL_LINES', 4, 'GrossPay', 'money', 'required'),
    ('ERP_PAYROLL_LINES', 5, 'NetPay', 'money', 'optional'),
    ('CRM_ACCOUNTS', 1, 'AccountId', 'id', 'marker'),
    ('CRM_ACCOUNTS', 2, 'AccountCode', 'text', 'marker'),
    ('CRM_ACCOUNTS', 3, 'Name', 'text', 'required'),
    ('CRM_ACCOUNTS', 4, 'Region', 'text', 'required'),
    ('CRM_ACCOUNTS', 5, 'CreatedAt', 'time', 'optional'),
    ('CRM_CONTACTS', 1, 'ContactId', 'id', 'marker'),
    ('CRM_CONTACTS', 2, 'AccountId', 'id', 'marker'),
    ('CRM_CONTACTS', 3, 'Email', 'text', 'marker'),
    ('CRM_CONTACTS', 4, 'FullName', 'text', 'required'),
    ('CRM_CONTACTS', 5, 'IsPrimary', 'flag', 'required'),
    ('CRM_OPPORTUNITIES', 1, 'OppId', 'id', 'marker'),
    ('CRM_OPPORTUNITIES', 2, 'AccountId', 'id', 'marker'),
    ('CRM_OPPORTUNITIES', 3, 'Title', 'text', 'required'),
    ('CRM_OPPORTUNITIES', 4, 'Stage', 'text', 'required'),
    ('CRM_OPPORTUNITIES', 5, 'AmountUsd', 'dollars', 'required'),
    ('CRM_OPPORTUNITIES', 6, 'CloseDate', 'date', 'optional')
),
-- DuckDB reads JSON numbers as doubles, so amounts are put in quotes first to keep all digits.
amount_quoting (bare, quoted) AS (VALUES
    ('("\w*(?:Usd|Salary|Pay|Price)"\s*:\s*)(-?\d+\.\d+)([\s,}])', '\1"\2"\3')
),
envelope_objects AS (
    SELECT DISTINCT seqno, op, commit_ts, loaded_at,
        if(json_valid(payload), regexp_replace(payload, bare, quoted, 'g'), '{}') AS j
    FROM raw_envelopes, amount_quoting
),
envelope_members AS (
    SELECT *,
        coalesce(json_type(j, '$.' || field), 'NULL') AS form,
        json_extract_string(j, '$.' || field) AS v,
        regexp_full_match(v, '-?\d+(\.\d+)?([eE][+-]?\d+)?') AS is_number,
        CASE kind
            WHEN 'text' THEN form = 'VARCHAR'
            WHEN 'flag' THEN form = 'BOOLEAN'
            WHEN 'id' THEN regexp_full_match(v, '-?\d+') AND try_cast(v AS BIGINT) IS NOT NULL
            WHEN 'money' THEN is_number AND try_cast(v AS DECIMAL(18, 4)) IS NOT NULL
            WHEN 'dollars' THEN is_number AND try_cast(v AS DECIMAL(18, 2)) IS NOT NULL
            WHEN 'date' THEN regexp_full_match(v, '\d{4}-\d\d-\d\d')
                AND try_cast(v AS DATE) IS NOT NULL
            WHEN 'time' THEN regexp_full_match(v, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}')
                AND try_cast(v AS TIMESTAMP) IS NOT NULL
        END AS readable
    FROM envelope_objects, envelope_fields
),
envelope_verdicts AS (
    SELECT seqno, source_table,
        arg_min(field, field_no)
            FILTER (if(form = 'NULL', role != 'optional', NOT readable)) AS bad_field,
        any_value(try_cast(v AS BIGINT)) FILTER (field_no = 1) AS row_id
    FROM envelope_members
    GROUP BY ALL
    HAVING bool_and(role != 'marker' OR form != 'NULL')
),
valid_envelopes AS MATERIALIZED (
    SELECT * FROM envelope_objects JOIN envelope_verdicts USING (seqno) WHERE bad_field IS NULL
),
department_changes AS (
    SELECT seqno, op, commit_ts, loaded_at, row_id AS dept_id, j->>'DeptCode' AS dept_code,
        j->>'DeptName' AS dept_name, try_cast(j->>'BudgetUsd' AS DECIMAL(18, 2)) AS budget_usd
    FROM valid_envelopes WHERE source_table = 'ERP_DEPARTMENTS'
),
employee_changes AS (
    SELECT seqno, op, commit_ts, loaded_at, row_id AS employee_id,
        try_cast(j->>'DeptId' AS BIGINT) AS dept_id, j->>'EmpCode' AS emp_code,
        j->>'FullName' AS full_name, try_cast(j->>'HireDate' AS DATE) AS hire_date,
        try_cast(j->>'Salary' AS DECIMAL(18, 4)) AS salary
    FROM valid_envelopes WHERE source_table = 'ERP_EMPLOYEES'
),
payroll_run_changes AS (
    SELECT seqno, op, commit_ts, loaded_at, row_id AS run_id, j->>'RunMonth' AS run_month,
        j->>'Status' AS status
    FROM valid_envelopes WHERE source_table = 'ERP_PAYROLL_RUNS'
),
payroll_line_changes AS (
    SELECT seqno, op, commit_ts, loaded_at, row_id AS line_id,
        try_cast(j->>'RunId' AS BIGINT) AS run_id,
        try_cast(j->>'EmployeeId' AS BIGINT) AS employee_id,
        try_cast(j->>'GrossPay' AS DECIMAL(18, 4)) AS gross_pay,
        coalesce(
            try_cast(j->>'NetPay' AS DECIMAL(18, 4)),
            round(gross_pay::DECIMAL(30, 4) * 0.92, 4)::DECIMAL(18, 4)
        ) AS net_pay
    FROM valid_envelopes WHERE source_table = 'ERP_PAYROLL_LINES'
),
account_changes AS (
    SELECT seqno, op, commit_ts, loaded_at, row_id AS account_id,
        j->>'AccountCode' AS account_code, j->>'Name' AS name, j->>'Region' AS region,
        try_cast(j->>'CreatedAt' AS TIMESTAMP) AS created_at
    FROM valid_envelopes WHERE source_table = 'CRM_ACCOUNTS'
),
contact_changes AS (
    SELECT seqno, op, commit_ts, loaded_at, row_id AS contact_id,
        try_cast(j->>'AccountId' AS BIGINT) AS account_id, j->>'Email' AS email,
        j->>'FullName' AS full_name, try_cast(j->>'IsPrimary' AS BOOLEAN) AS is_primary
    FROM valid_envelopes WHERE source_table = 'CRM_CONTACTS'
),
opportunity_changes AS (
    SELECT seqno, op, commit_ts, loaded_at, row_id AS opp_id,
        try_cast(j->>'AccountId' AS BIGINT) AS account_id, j->>'Title' AS title,
        j->>'Stage' AS stage, try_cast(j->>'AmountUsd' AS DECIMAL(18, 2)) AS amount_usd,
        try_cast(j->>'CloseDate' AS DATE) AS close_date
    FROM valid_envelopes WHERE source_table = 'CRM_OPPORTUNITIES'
),
line_changes AS (
    SELECT *, coalesce(line_total, quantity * unit_price::DECIMAL(38, 4)) AS total
    FROM cdc_order_items
),

-- The changes of all 15 source tables, and those of them that make the current rows.
source_tables (source_table) AS (
    SELECT unnest(['CATEGORIES', 'CUSTOMERS', 'PRODUCTS', 'ORDERS', 'ORDER_ITEMS',
        'INV_WAREHOUSES', 'INV_SKU', 'INV_STOCK_MOVEMENTS'])
    UNION SELECT source_table FROM envelope_fields
),
typed_changes AS (
    SELECT 'cdc_customers' AS feed, 'CUSTOMERS' AS source_table, customer_id AS row_id, *
    FROM cdc_customers
    UNION ALL BY NAME
    SELECT 'cdc_products' AS feed, 'PRODUCTS' AS source_table, product_id AS row_id, *
    FROM cdc_products
    UNION ALL BY NAME
    SELECT 'cdc_orders' AS feed, 'ORDERS' AS source_table, order_id AS row_id, * FROM cdc_orders
    UNION ALL BY NAME
    SELECT 'cdc_order_items' AS feed, 'ORDER_ITEMS' AS source_table, order_item_id AS row_id, *
    FROM cdc_order_items
    UNION ALL BY NAME
    SELECT 'cdc_skus' AS feed, 'INV_SKU' AS source_table, sku_id AS row_id, * FROM cdc_skus
    UNION ALL BY NAME
    SELECT 'cdc_stock_movements' AS feed, 'INV_STOCK_MOVEMENTS' AS source_table, mov_id AS row_id, *
    FROM cdc_stock_movements
),
all_changes AS (
    SELECT source_table, row_id, seqno, op, commit_ts, loaded_at, email FROM typed_changes
    UNION ALL BY NAME
    SELECT source_table, row_id, seqno, op, commit_ts, loaded_at FROM valid_envelopes
    UNION ALL BY NAME SELECT 'CATEGORIES' AS source_table, category_id AS row_id FROM categories
    UNION ALL BY NAME SELECT 'INV_WAREHOUSES' AS source_table, wh_id AS row_id FROM warehouses
),
all_current AS (
    SELECT * FROM all_changes
    QUALIFY op IS DISTINCT FROM 'D' AND 1 = row_number() OVER (
        PARTITION BY source_table, row_id ORDER BY commit_ts DESC NULLS LAST, seqno DESC)
),
admitted_current AS (
    SELECT * FROM all_changes WHERE source_table != 'CUSTOMERS' OR email IS NOT NULL
    QUALIFY op IS DISTINCT FROM 'D' AND 1 = row_number() OVER (
        PARTITION BY source_table, row_id ORDER BY commit_ts DESC NULLS LAST, seqno DESC)
),
arrivals AS (
    SELECT feed, seqno, op, commit_ts, loaded_at FROM typed_changes
    UNION SELECT 'raw_envelopes', seqno, op, commit_ts, loaded_at FROM raw_envelopes
),
current_customers AS (
    SELECT * FROM cdc_customers QUALIFY op IS DISTINCT FROM 'D' AND 1 = row_number() OVER (
        PARTITION BY customer_id ORDER BY commit_ts DESC NULLS LAST, seqno DESC)
),
admitted_customers AS (
    SELECT * FROM cdc_customers WHERE email IS NOT NULL
    QUALIFY op IS DISTINCT FROM 'D' AND 1 = row_number() OVER (
        PARTITION BY customer_id ORDER BY commit_ts DESC NULLS LAST, seqno DESC)
),
current_products AS (
    SELECT * FROM cdc_products QUALIFY op IS DISTINCT FROM 'D' AND 1 = row_number() OVER (
        PARTITION BY product_id ORDER BY commit_ts DESC NULLS LAST, seqno DESC)
),
current_orders AS (
    SELECT * FROM cdc_orders QUALIFY op IS DISTINCT FROM 'D' AND 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY commit_ts DESC NULLS LAST, seqno DESC)
),
current_lines AS (
    SELECT * FROM line_changes QUALIFY op IS DISTINCT FROM 'D' AND 1 = row_number() OVER (
        PARTITION BY order_item_id ORDER BY commit_ts DESC NULLS LAST, seqno DESC)
),
current_skus AS (
    SELECT * FROM cdc_skus QUALIFY op IS DISTINCT FROM 'D' AND 1 = row_number() OVER (
        PARTITION BY sku_id ORDER BY commit_ts DESC NULLS LAST, seqno DESC)
),
current_movements AS (
    SELECT * FROM cdc_stock_movements QUALIFY op IS DISTINCT FROM 'D' AND 1 = row_number() OVER (
        PARTITION BY mov_id ORDER BY commit_ts DESC NULLS LAST, seqno DESC)
),
current_seqnos AS (
    SELECT source_table, seqno FROM valid_envelopes
    QUALIFY op IS DISTINCT FROM 'D' AND 1 = row_number() OVER (
        PARTITION BY source_table, row_id ORDER BY commit_ts DESC NULLS LAST, seqno DESC)
),
current_departments AS (
    SELECT * FROM department_changes
    WHERE seqno IN (SELECT seqno FROM current_seqnos WHERE source_table = 'ERP_DEPARTMENTS')
),
current_employees AS (
    SELECT * FROM employee_changes
    WHERE seqno IN (SELECT seqno FROM current_seqnos WHERE source_table = 'ERP_EMPLOYEES')
),
current_payroll_runs AS (
    SELECT * FROM payroll_run_changes
    WHERE seqno IN (SELECT seqno FROM current_seqnos WHERE source_table = 'ERP_PAYROLL_RUNS')
),
current_payroll_lines AS (
    SELECT * FROM payroll_line_changes
    WHERE seqno IN (SELECT seqno FROM current_seqnos WHERE source_table = 'ERP_PAYROLL_LINES')
),
current_accounts AS (
    SELECT * FROM account_changes
    WHERE seqno IN (SELECT seqno FROM current_seqnos WHERE source_table = 'CRM_ACCOUNTS')
),
current_contacts AS (
    SELECT * FROM contact_changes
    WHERE seqno IN (SELECT seqno FROM current_seqnos WHERE source_table = 'CRM_CONTACTS')
),
current_opportunities AS (
    SELECT * FROM opportunity_changes
    WHERE seqno IN (SELECT seqno FROM current_seqnos WHERE source_table = 'CRM_OPPORTUNITIES')
),

-- The three runs of a replay, the changes that are current in each, and the history they leave.
runs (run_no, run_at, sees_before) AS (VALUES
    (1, TIMESTAMP '2025-03-01', TIMESTAMP '2025-03-01'),
    (2, TIMESTAMP '2025-05-01', TIMESTAMP '2025-05-01'),
    (3, TIMESTAMP '2025-07-01', TIMESTAMP 'infinity')
),
current_by_run AS (
    SELECT run_no, run_at, source_table, row_id, seqno
    FROM all_changes JOIN runs ON loaded_at < sees_before
    QUALIFY op IS DISTINCT FROM 'D' AND 1 = row_number() OVER (
        PARTITION BY run_no, source_table, row_id ORDER BY commit_ts DESC NULLS LAST, seqno DESC)
),
customers_by_run AS (
    SELECT DISTINCT run_at, c.* FROM current_by_run JOIN cdc_customers c USING (seqno)
    WHERE source_table = 'CUSTOMERS'
),
products_by_run AS (
    SELECT DISTINCT run_at, c.* FROM current_by_run JOIN cdc_products c USING (seqno)
    WHERE source_table = 'PRODUCTS'
),
orders_by_run AS (
    SELECT DISTINCT run_at, c.* FROM current_by_run JOIN cdc_orders c USING (seqno)
    WHERE source_table = 'ORDERS'
),
lines_by_run AS (
    SELECT DISTINCT run_at, c.* FROM current_by_run JOIN line_changes c USING (seqno)
    WHERE source_table = 'ORDER_ITEMS'
),
tracked_values (source_table, seqno, tracked) AS (
    SELECT 'CUSTOMERS', seqno, [full_name, email, country] FROM cdc_customers
    UNION SELECT 'PRODUCTS', seqno,
        [product_name, list_price::TEXT, is_active::TEXT, category_id::TEXT] FROM cdc_products
    UNION SELECT 'ORDERS', seqno, [status, total_amount::TEXT, notes] FROM cdc_orders
    UNION SELECT 'INV_SKU', seqno, [descr, unit_cost::TEXT] FROM cdc_skus
    UNION SELECT 'ERP_EMPLOYEES', seqno,
        [full_name, salary::TEXT, dept_id::TEXT, hire_date::TEXT] FROM employee_changes
    UNION SELECT 'CRM_ACCOUNTS', seqno, [name, region] FROM account_changes
    UNION SELECT 'CRM_OPPORTUNITIES', seqno,
        [stage, amount_usd::TEXT, close_date::TEXT] FROM opportunity_changes
),
snapshot_states AS (
    SELECT source_table, row_id, run_at, seqno, tracked
    FROM (SELECT DISTINCT source_table, row_id, runs.run_at FROM current_by_run, runs)
    LEFT JOIN current_by_run USING (source_table, row_id, run_at)
    LEFT JOIN tracked_values USING (source_table, seqno)
    WHERE tracked IS NOT NULL OR source_table NOT IN ('ORDERS', 'CRM_OPPORTUNITIES')
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY source_table, row_id ORDER BY run_at)
),
snapshot_versions AS (
    SELECT source_table, row_id, run_at AS valid_from,
        lead(run_at) OVER (PARTITION BY source_table, row_id ORDER BY run_at) AS valid_to, seqno
    FROM snapshot_states QUALIFY tracked IS NOT NULL
),

-- The elements of the calls' JSON arrays. Member `text` holds only those that are JSON strings.
call_elements AS (
    SELECT call_id, proc_name, order_id, element_no::INT AS element_no,
        MAP {
            'code': if(json_type(e, '$.CustomerCode') = 'VARCHAR', e->>'CustomerCode', NULL),
            'full_name': if(json_type(e, '$.FullName') = 'VARCHAR', e->>'FullName', NULL),
            'email': if(json_type(e, '$.Email') = 'VARCHAR', e->>'Email', NULL),
            'country': if(json_type(e, '$.Country') = 'VARCHAR', e->>'Country', NULL),
            'account_code': if(json_type(e, '$.AccountCode') = 'VARCHAR', e->>'AccountCode', NULL),
            'name': if(json_type(e, '$.Name') = 'VARCHAR', e->>'Name', NULL),
            'region': if(json_type(e, '$.Region') = 'VARCHAR', e->>'Region', NULL)
        } AS text,
        try_cast(regexp_extract(e->>'ProductId', '^-?\d+$') AS BIGINT) AS product_id,
        try_cast(regexp_extract(e->>'Quantity', '^-?\d+$') AS INT) AS quantity,
        try_cast(e->>'UnitPrice' AS DECIMAL(18, 4)) AS unit_price,
        try_cast(e->>'NewPrice' AS DECIMAL(18, 4)) AS new_price,
        if(json_type(e, '$.IsActive') = 'BOOLEAN', (e->>'IsActive') = 'true', NULL) AS is_active
    FROM proc_calls, amount_quoting,
        unnest(json_extract(
            if(json_valid(json_arg), regexp_replace(json_arg, bare, quoted, 'g'), '[]'), '$[*]'
        )) WITH ORDINALITY AS listed (e, element_no)
)
