WITH first_lines AS (
    SELECT order_id, sku, order_item_id
    FROM current_lines
    JOIN current_orders USING (order_id)
    JOIN current_customers USING (customer_id)
    JOIN current_products USING (product_id)
    JOIN categories USING (category_id)
    ORDER BY ALL LIMIT 3
)
SELECT (SELECT count(*) FROM categories) AS category_count,
    (SELECT count(*) FROM current_customers) AS customer_count,
    (SELECT count(*) FROM current_products) AS product_count,
    (SELECT count(*) FROM current_orders) AS order_count,
    (SELECT count(*) FROM current_lines) AS line_count,
    (SELECT count(*) FROM current_orders WHERE status = 'Open') AS open_order_count, grand_total,
    if(cents < 0, '$-', '$') || format('{:,}', trunc(abs(cents))::HUGEINT) || right(cents::TEXT, 3)
        AS grand_total_fmt,
    (SELECT coalesce(list(order_item_id ORDER BY order_id, sku, order_item_id), [])
    FROM first_lines) AS first_lines
FROM (SELECT sum(total_amount) AS grand_total, round(grand_total, 2) AS cents FROM current_orders)
