WITH opening AS (
    SELECT * FROM (SELECT DISTINCT * FROM cdc_orders WHERE op IS DISTINCT FROM 'D')
    QUALIFY (status, total_amount, notes) IS DISTINCT FROM lag((status, total_amount, notes))
        OVER (PARTITION BY order_id ORDER BY commit_ts NULLS FIRST, seqno)
), versions AS (
    SELECT *, coalesce(commit_ts, loaded_at) AS last_changed_at FROM opening
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY commit_ts DESC NULLS LAST, seqno DESC)
)
SELECT order_id, customer_id, full_name AS customer_name, country AS customer_country, order_date,
    status, total_amount, last_changed_at,
    if(status = 'Closed', last_changed_at::DATE - order_date, NULL)::INT AS days_to_ship,
    if(total_amount < 100, 'LOW', if(total_amount < 500, 'MEDIUM', 'HIGH')) AS order_value_tier,
    row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) - 1
        AS prior_order_count,
    prior_order_count > 0 AS is_repeat_customer
FROM versions LEFT JOIN current_customers USING (customer_id)
