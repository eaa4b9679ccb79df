SELECT *, if(failures = 0, 'PASS', upper(severity)) AS outcome
FROM (VALUES
    ('CUSTOMERS', 'email', 'not_null', 'warn',
        (SELECT count(*) - count(email) FROM current_customers)),
    ('ORDERS', 'customer_id', 'not_null', 'error',
        (SELECT count(*) - count(customer_id) FROM current_orders)),
    ('CUSTOMERS', 'customer_code', 'unique', 'error', (SELECT count(*) FROM (
        SELECT 1 FROM current_customers GROUP BY customer_code HAVING count(*) > 1))),
    ('PRODUCTS', 'sku', 'unique', 'error', (SELECT count(*) FROM (
        SELECT 1 FROM current_products GROUP BY sku HAVING count(*) > 1))),
    ('ORDERS', 'order_id', 'unique', 'error', (SELECT count(*) FROM (
        SELECT 1 FROM current_orders GROUP BY order_id HAVING count(*) > 1))),
    ('ORDER_ITEMS', 'order_item_id', 'unique', 'error', (SELECT count(*) FROM (
        SELECT 1 FROM current_lines GROUP BY order_item_id HAVING count(*) > 1))),
    ('ORDERS', 'customer_id', 'relationships', 'error',
        (SELECT count(*) FROM current_orders ANTI JOIN current_customers USING (customer_id))),
    ('ORDER_ITEMS', 'order_id', 'relationships', 'error',
        (SELECT count(*) FROM current_lines ANTI JOIN current_orders USING (order_id))),
    ('ORDER_ITEMS', 'product_id', 'relationships', 'error',
        (SELECT count(*) FROM current_lines ANTI JOIN current_products USING (product_id))),
    ('ORDERS', 'status', 'accepted_values', 'error',
        (SELECT count(DISTINCT status) FROM current_orders
        WHERE status NOT IN ('Open', 'Shipped', 'Closed', 'Cancelled', 'On Hold')))
) AS tests (source_table, column_name, test_kind, severity, failures)
