SELECT order_id, customer_id, order_date, status, total_amount, notes, customer_code,
    full_name AS customer_name,
    if(cents < 0, '$-', '$') || format('{:,}', trunc(abs(cents))::HUGEINT) || right(cents::TEXT, 3)
        AS total_amount_fmt,
    (DATE '2025-07-01' - order_date)::INT AS days_open
FROM (SELECT *, round(total_amount, 2) AS cents FROM current_orders)
JOIN current_customers USING (customer_id)
WHERE status = 'Open'
