SELECT 'stg_' || lower(source_table) AS silver_table, row_id, seqno, commit_ts,
    '20250701' AS load_dt, quantity * unit_price::DECIMAL(38, 4) AS line_total
FROM typed_changes
WHERE op IS DISTINCT FROM 'D' AND source_table IN ('CUSTOMERS', 'PRODUCTS', 'ORDERS', 'ORDER_ITEMS')
QUALIFY 1 = row_number() OVER (
    PARTITION BY source_table, row_id ORDER BY commit_ts DESC NULLS LAST, seqno DESC)
