WITH creations (source_table, seqno, created_at) AS (
    SELECT 'CUSTOMERS', seqno, created_at FROM cdc_customers
    UNION SELECT 'CRM_ACCOUNTS', seqno, created_at FROM account_changes
)
SELECT source_table, row_id, seqno, CASE
    WHEN source_table IN ('CUSTOMERS', 'CRM_ACCOUNTS') THEN coalesce(commit_ts, created_at)
    WHEN source_table IN ('ORDER_ITEMS', 'ERP_PAYROLL_RUNS', 'ERP_PAYROLL_LINES',
        'INV_STOCK_MOVEMENTS') THEN loaded_at
    ELSE coalesce(commit_ts, loaded_at) END AS effective_ts
FROM all_changes LEFT JOIN creations USING (source_table, seqno)
WHERE op IS DISTINCT FROM 'D'
QUALIFY 1 = row_number() OVER (
    PARTITION BY source_table, row_id
    ORDER BY effective_ts DESC NULLS LAST, loaded_at DESC, seqno DESC)
