WITH silver AS (
    SELECT * FROM typed_changes WHERE op IS DISTINCT FROM 'D'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY source_table, row_id ORDER BY commit_ts DESC NULLS LAST, seqno DESC)
)
SELECT order_id, o.customer_id, o.status AS order_status, o.order_date,
    o.commit_ts AS order_updated_at, coalesce(sum(l.quantity), 0)::BIGINT AS total_items,
    coalesce(sum(l.quantity * l.unit_price::DECIMAL(38, 4)), 0) AS gross_revenue
FROM (FROM silver WHERE source_table = 'ORDERS') o
LEFT JOIN (FROM silver WHERE source_table = 'ORDER_ITEMS') l USING (order_id)
GROUP BY ALL
