WITH totals AS (
    SELECT customer_id, customer_code, full_name, email, country, count(order_id) AS order_count,
        coalesce(sum(total_amount), 0) AS sum_order_totals, min(order_date) AS first_order_date,
        max(order_date) AS last_order_date, round(coalesce(sum(total_amount), 0), 2) AS cents
    FROM current_customers LEFT JOIN current_orders USING (customer_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (cents),
    if(cents < 0, '$-', '$') || format('{:,}', trunc(abs(cents))::HUGEINT) || right(cents::TEXT, 3)
        AS sum_order_totals_fmt
FROM totals
