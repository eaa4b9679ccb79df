WITH staged AS (
    SELECT run_at, source_table, row_id, seqno FROM all_changes JOIN runs ON loaded_at < sees_before
    WHERE run_no > 1 AND (source_table != 'CUSTOMERS' OR email IS NOT NULL)
    QUALIFY op IS DISTINCT FROM 'D' AND 1 = row_number() OVER (
        PARTITION BY run_at, source_table, row_id ORDER BY commit_ts DESC NULLS LAST, seqno DESC)
    UNION ALL SELECT run_at, 'INV_WAREHOUSES', wh_id, NULL FROM warehouses, runs WHERE run_no > 1
), pointers (source_table, seqno, parent, parent_id) AS (
    SELECT 'ORDERS', seqno, 'CUSTOMERS', customer_id FROM cdc_orders
    UNION SELECT 'ORDER_ITEMS', seqno, 'ORDERS', order_id FROM cdc_order_items
    UNION SELECT 'ORDER_ITEMS', seqno, 'PRODUCTS', product_id FROM cdc_order_items
    UNION SELECT 'INV_STOCK_MOVEMENTS', seqno, 'INV_WAREHOUSES', wh_id FROM cdc_stock_movements
    UNION SELECT 'INV_STOCK_MOVEMENTS', seqno, 'INV_SKU', sku_id FROM cdc_stock_movements
), checked AS (
    SELECT c.run_at, c.source_table, c.row_id, count(parent) - count(p.row_id) AS dangling
    FROM staged c LEFT JOIN pointers USING (source_table, seqno)
    LEFT JOIN staged p ON (p.run_at, p.source_table, p.row_id) = (c.run_at, parent, parent_id)
    GROUP BY ALL
), model_rows (run_at, layer, source_table, row_id, orphans) AS (
    SELECT run_at, 'staging', source_table, row_id, if(source_table LIKE 'ORDER%', dangling, 0)
    FROM checked
    UNION SELECT run_at, 'report', source_table, row_id, 0 FROM checked WHERE dangling = 0
    UNION SELECT runs.run_at, 'intermediate', source_table, row_id, 0
    FROM staged s JOIN runs ON s.run_at <= runs.run_at
    WHERE s.run_at = runs.run_at
        OR source_table NOT IN ('CUSTOMERS', 'PRODUCTS', 'ERP_EMPLOYEES', 'CRM_ACCOUNTS')
), models (layer, source_table) AS (
    SELECT 'staging', source_table FROM source_tables
    WHERE source_table NOT IN ('CATEGORIES', 'ERP_PAYROLL_RUNS')
    UNION ALL SELECT 'intermediate', unnest(['CUSTOMERS', 'PRODUCTS', 'ERP_EMPLOYEES', 'CRM_ACCOUNTS',
        'ORDERS', 'ORDER_ITEMS', 'ERP_PAYROLL_LINES', 'CRM_OPPORTUNITIES', 'INV_STOCK_MOVEMENTS'])
    UNION ALL SELECT 'report', 'INV_STOCK_MOVEMENTS'
)
SELECT run_at, layer, source_table, count(row_id) AS row_count, 0::BIGINT AS key_failures,
    coalesce(sum(orphans), 0)::BIGINT AS orphans, if(sum(orphans) > 0, 'ERROR', 'PASS') AS outcome
FROM (FROM runs, models WHERE run_no > 1) LEFT JOIN model_rows USING (run_at, layer, source_table)
GROUP BY run_at, layer, source_table
