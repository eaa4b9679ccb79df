WITH found AS (
    SELECT order_id, order_date, status, total_amount, customer_code, country
    FROM current_orders JOIN current_customers USING (customer_id)
)
SELECT 1 AS search_no, row_number() OVER (ORDER BY order_date DESC, order_id) AS row_no, *
FROM found WHERE status = 'Open'
UNION ALL
SELECT 2, row_number() OVER (ORDER BY total_amount, order_id), *
FROM found WHERE country = 'US' AND total_amount >= 500
UNION ALL
SELECT 3, row_number() OVER (ORDER BY order_date DESC, order_id), *
FROM found WHERE status = 'Closed' AND country = 'DE'
