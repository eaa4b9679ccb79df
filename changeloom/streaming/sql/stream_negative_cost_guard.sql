SELECT DISTINCT seqno, sku_id, unit_cost, 'CONSTRAINT_VIOLATION' AS dml_action,
    'negative cost detected' AS note
FROM cdc_skus
WHERE op IS DISTINCT FROM 'D' AND unit_cost < 0
