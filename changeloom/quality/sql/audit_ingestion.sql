SELECT source_table, count(row_id) AS row_count, max(commit_ts) AS max_commit_ts,
    max(loaded_at) AS max_loaded_at, TIMESTAMP '2025-07-01' AS run_ts
FROM source_tables LEFT JOIN all_current USING (source_table)
WHERE source_table IN ('CUSTOMERS', 'PRODUCTS', 'ORDERS', 'ORDER_ITEMS', 'ERP_EMPLOYEES',
    'CRM_OPPORTUNITIES', 'INV_STOCK_MOVEMENTS')
GROUP BY source_table
