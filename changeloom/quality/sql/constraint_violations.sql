WITH codes (source_table, row_id, column_name, code) AS (
    SELECT 'CUSTOMERS', customer_id, 'customer_code', customer_code FROM current_customers
    UNION ALL SELECT 'PRODUCTS', product_id, 'sku', sku FROM current_products
    UNION ALL SELECT 'INV_SKU', sku_id, 'sku_code', sku_code FROM current_skus
    UNION ALL SELECT 'INV_WAREHOUSES', wh_id, 'wh_code', wh_code FROM warehouses
    UNION ALL SELECT 'ERP_DEPARTMENTS', dept_id, 'dept_code', dept_code FROM current_departments
    UNION ALL SELECT 'ERP_EMPLOYEES', employee_id, 'emp_code', emp_code FROM current_employees
    UNION ALL SELECT 'CRM_ACCOUNTS', account_id, 'account_code', account_code FROM current_accounts
), links (source_table, row_id, column_name, parent, parent_id) AS (
    SELECT 'PRODUCTS', product_id, 'category_id', 'CATEGORIES', category_id FROM current_products
    UNION ALL SELECT 'ORDERS', order_id, 'customer_id', 'CUSTOMERS', customer_id FROM current_orders
    UNION ALL SELECT 'ORDER_ITEMS', order_item_id, 'order_id', 'ORDERS', order_id FROM current_lines
    UNION ALL SELECT 'ORDER_ITEMS', order_item_id, 'product_id', 'PRODUCTS', product_id
    FROM current_lines
    UNION ALL SELECT 'INV_STOCK_MOVEMENTS', mov_id, 'wh_id', 'INV_WAREHOUSES', wh_id
    FROM current_movements
    UNION ALL SELECT 'INV_STOCK_MOVEMENTS', mov_id, 'sku_id', 'INV_SKU', sku_id
    FROM current_movements
    UNION ALL SELECT 'ERP_EMPLOYEES', employee_id, 'dept_id', 'ERP_DEPARTMENTS', dept_id
    FROM current_employees
    UNION ALL SELECT 'ERP_PAYROLL_LINES', line_id, 'run_id', 'ERP_PAYROLL_RUNS', run_id
    FROM current_payroll_lines
    UNION ALL SELECT 'ERP_PAYROLL_LINES', line_id, 'employee_id', 'ERP_EMPLOYEES', employee_id
    FROM current_payroll_lines
    UNION ALL SELECT 'CRM_CONTACTS', contact_id, 'account_id', 'CRM_ACCOUNTS', account_id
    FROM current_contacts
    UNION ALL SELECT 'CRM_OPPORTUNITIES', opp_id, 'account_id', 'CRM_ACCOUNTS', account_id
    FROM current_opportunities
)
SELECT source_table, row_id, column_name, 'unique' AS violation
FROM codes QUALIFY count(*) OVER (PARTITION BY source_table, code) > 1
UNION ALL
SELECT source_table, row_id, column_name, 'foreign_key'
FROM links ANTI JOIN all_current p ON p.source_table = parent AND p.row_id = parent_id
UNION ALL
SELECT 'ORDER_ITEMS', order_item_id, 'quantity', 'check' FROM current_lines WHERE quantity <= 0
UNION ALL
SELECT 'INV_SKU', sku_id, 'unit_cost', 'check' FROM current_skus WHERE unit_cost < 0
