WITH states AS (
    SELECT *, (lag((status, total_amount, notes)) OVER (PARTITION BY order_id ORDER BY run_at))
        IS DISTINCT FROM (status, total_amount, notes) AS is_versioned
    FROM orders_by_run WHERE run_at >= '2025-05-01'
), latest_versions AS (
    SELECT runs.run_at, s.run_at AS valid_from, order_id, customer_id, order_date, status, total_amount
    FROM runs JOIN states s ON s.run_at <= runs.run_at AND is_versioned
    QUALIFY s.run_at = max(s.run_at) OVER (PARTITION BY runs.run_at, order_id)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_at, customer_id ORDER BY order_date, order_id) > 1
        AS is_repeat_customer
    FROM latest_versions
), customers AS (
    SELECT run_at, customer_id, full_name, email, country
    FROM cdc_customers JOIN runs ON loaded_at < sees_before WHERE email IS NOT NULL
    QUALIFY op IS DISTINCT FROM 'D' AND 1 = row_number() OVER (
        PARTITION BY run_at, customer_id ORDER BY commit_ts DESC NULLS LAST, seqno DESC)
), figures AS (
    SELECT run_at, order_id, {n: count(*), units: sum(quantity), revenue: sum(total)} AS f
    FROM lines_by_run GROUP BY run_at, order_id
), written AS (
    SELECT run_at, order_id, f FROM states LEFT JOIN figures USING (run_at, order_id)
    QUALIFY is_versioned OR f IS DISTINCT FROM lag(f) OVER (PARTITION BY order_id ORDER BY run_at)
)
SELECT order_id, customer_id, full_name AS customer_name, email AS customer_email,
    country AS customer_country, strftime(order_date, '%Y-%m') AS order_month, order_date, status,
    total_amount,
    if(total_amount < 100, 'LOW', if(total_amount < 500, 'MEDIUM', 'HIGH')) AS order_value_tier,
    is_repeat_customer,
    if(status = 'Closed', valid_from::DATE - order_date, NULL)::INT AS days_to_ship,
    coalesce(f.n, 0) AS line_count, coalesce(f.units, 0)::BIGINT AS total_quantity,
    coalesce(f.revenue, 0) AS gross_revenue, run_at AS updated_at
FROM written JOIN ranked USING (run_at, order_id) LEFT JOIN customers USING (run_at, customer_id)
QUALIFY run_at = max(run_at) OVER (PARTITION BY order_id)
