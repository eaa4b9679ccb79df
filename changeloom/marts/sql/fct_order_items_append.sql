SELECT order_item_id, order_id, product_id, quantity, unit_price, total AS line_total, customer_id,
    full_name AS customer_name, country AS customer_country, order_date,
    strftime(order_date, '%Y-%m') AS order_month, sku, product_name, category_id, category_name,
    run_at AS appended_at
FROM lines_by_run
LEFT JOIN orders_by_run USING (run_at, order_id)
LEFT JOIN customers_by_run USING (run_at, customer_id)
LEFT JOIN products_by_run USING (run_at, product_id)
LEFT JOIN categories USING (category_id)
QUALIFY run_at = min(run_at) OVER (PARTITION BY order_item_id)
