SELECT 'CUSTOMERS' AS source_table, 'email' AS column_name, 'not_null' AS test_kind,
    customer_id AS row_id, email AS bad_value
FROM current_customers WHERE email IS NULL
UNION ALL SELECT 'CUSTOMERS', 'customer_code', 'unique', customer_id, customer_code
FROM current_customers QUALIFY count(*) OVER (PARTITION BY customer_code) > 1
UNION ALL SELECT 'PRODUCTS', 'sku', 'unique', product_id, sku
FROM current_products QUALIFY count(*) OVER (PARTITION BY sku) > 1
UNION ALL SELECT 'ORDERS', 'customer_id', 'relationships', order_id, customer_id::TEXT
FROM current_orders ANTI JOIN current_customers USING (customer_id)
UNION ALL SELECT 'ORDER_ITEMS', 'order_id', 'relationships', order_item_id, order_id::TEXT
FROM current_lines ANTI JOIN current_orders USING (order_id)
UNION ALL SELECT 'ORDER_ITEMS', 'product_id', 'relationships', order_item_id, product_id::TEXT
FROM current_lines ANTI JOIN current_products USING (product_id)
UNION ALL SELECT 'ORDERS', 'status', 'accepted_values', order_id, status
FROM current_orders WHERE status NOT IN ('Open', 'Shipped', 'Closed', 'Cancelled', 'On Hold')
