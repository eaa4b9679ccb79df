SELECT order_id, customer_id, full_name AS customer_name, email AS customer_email,
    country AS customer_country, strftime(order_date, '%Y-%m') AS order_month, order_date, status,
    total_amount,
    if(total_amount < 100, 'LOW', if(total_amount < 500, 'MEDIUM', 'HIGH')) AS order_value_tier,
    row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) > 1
        AS is_repeat_customer,
    if(status = 'Closed', DATE '2025-07-01' - order_date, NULL)::INT AS days_to_ship,
    coalesce(n, 0) AS line_count, coalesce(units, 0)::BIGINT AS total_quantity,
    coalesce(revenue, 0) AS gross_revenue
FROM current_orders
LEFT JOIN admitted_customers USING (customer_id)
LEFT JOIN (
    SELECT order_id, count(*) AS n, sum(quantity) AS units, sum(total) AS revenue
    FROM current_lines GROUP BY ALL
) USING (order_id)
