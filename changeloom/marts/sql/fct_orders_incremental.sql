WITH states AS (
    SELECT order_id, status, total_amount, strftime(order_date, '%Y-%m') AS order_month,
        count(order_item_id) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
        coalesce(sum(total), 0) AS gross_revenue, run_at AS updated_at
    FROM orders_by_run LEFT JOIN lines_by_run USING (run_at, order_id)
    GROUP BY ALL
), altered AS (
    SELECT *, (status, total_amount, order_month, line_count, total_quantity, gross_revenue) AS image
    FROM states
    QUALIFY image IS DISTINCT FROM lag(image) OVER (PARTITION BY order_id ORDER BY updated_at)
)
SELECT * EXCLUDE (image) FROM altered
QUALIFY updated_at = max(updated_at) OVER (PARTITION BY order_id)
