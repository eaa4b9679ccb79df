WITH RECURSIVE walks (first_id, last_id, depth) AS (
    SELECT category_id, category_id, 0 FROM categories
    UNION
    SELECT first_id, category_id, depth + 1
    FROM walks JOIN categories
        ON category_id > last_id AND (31 * last_id::HUGEINT + category_id) % 3 = 0
    WHERE depth < 5
)
SELECT 'rpt_order_line_detail' AS model, count(*) AS row_count, coalesce(sum(total), 0) AS amount
FROM current_lines
JOIN current_orders USING (order_id)
JOIN admitted_customers USING (customer_id)
JOIN current_products USING (product_id)
JOIN categories USING (category_id)
UNION ALL
SELECT 'rpt_open_orders', count(*), coalesce(sum(total_amount), 0)
FROM current_orders JOIN admitted_customers USING (customer_id) WHERE status = 'Open'
UNION ALL
SELECT 'rpt_customer_order_totals', count(DISTINCT customer_id), coalesce(sum(total_amount), 0)
FROM admitted_customers LEFT JOIN current_orders USING (customer_id)
UNION ALL SELECT 'rpt_category_closure', count(*), 0 FROM walks
UNION ALL SELECT 'dim_date', DATE '2035-01-01' - DATE '2020-01-01', 0
