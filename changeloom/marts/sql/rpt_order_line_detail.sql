SELECT order_item_id, order_id, order_date, status, customer_code, full_name AS customer_name, sku,
    product_name, category_name, quantity, unit_price, total AS line_total,
    if(cents < 0, '$-', '$') || format('{:,}', trunc(abs(cents))::HUGEINT) || right(cents::TEXT, 3)
        AS line_total_fmt
FROM (SELECT *, round(total, 2) AS cents FROM current_lines)
JOIN current_orders USING (order_id)
JOIN current_customers USING (customer_id)
JOIN current_products USING (product_id)
JOIN categories USING (category_id)
