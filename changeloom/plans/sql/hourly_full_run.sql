WITH merged AS (
    SELECT *, CASE left(source_table, 3) WHEN 'ERP' THEN 'erp' WHEN 'CRM' THEN 'crm'
        WHEN 'INV' THEN 'inventory' ELSE 'orders' END AS domain_name
    FROM admitted_current
), summary_keys (domain_name, first_key, second_key) AS (
    SELECT 'erp', run_month, dept_code
    FROM current_payroll_lines
    LEFT JOIN current_payroll_runs USING (run_id)
    LEFT JOIN current_employees USING (employee_id)
    LEFT JOIN current_departments USING (dept_id)
    UNION
    SELECT 'crm', region, stage
    FROM current_opportunities LEFT JOIN current_accounts USING (account_id)
    UNION
    SELECT 'inventory', wh_code, sku_code
    FROM current_movements LEFT JOIN warehouses USING (wh_id) LEFT JOIN current_skus USING (sku_id)
), orphans AS (
    SELECT 1 FROM current_orders ANTI JOIN admitted_customers USING (customer_id)
    UNION SELECT 1 FROM current_lines ANTI JOIN current_orders USING (order_id)
    UNION SELECT 1 FROM current_lines ANTI JOIN current_products USING (product_id)
), layers (domain_name, layer, rows_loaded, tests_failed) AS (
    SELECT domain_name, 'BRONZE', count(*), false FROM merged GROUP BY ALL
    UNION ALL
    SELECT domain_name, 'SILVER', count(*), false
    FROM merged SEMI JOIN tracked_values USING (source_table) GROUP BY ALL
    UNION ALL
    SELECT domain_name, 'GOLD', count(*), bool_or(first_key IS NULL OR second_key IS NULL)
    FROM summary_keys GROUP BY ALL
    UNION ALL
    SELECT 'orders', 'GOLD', count(*), EXISTS (FROM orphans) FROM current_orders
)
SELECT domain_name, layer, rows_loaded, 'run-20250701T000000' AS run_id,
    if(tests_failed, 'PARTIAL', 'SUCCESS') AS status
FROM layers
