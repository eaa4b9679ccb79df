SELECT DISTINCT order_id, customer_id, order_date, status, total_amount, notes, valid_from,
    valid_to, md5(order_id || '/' || valid_from) AS scd_id
FROM snapshot_versions JOIN cdc_orders USING (seqno)
WHERE source_table = 'ORDERS'
