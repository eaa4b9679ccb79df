SELECT DISTINCT customer_id, customer_code, full_name, email, country, created_at, valid_from
FROM snapshot_versions JOIN cdc_customers USING (seqno)
WHERE source_table = 'CUSTOMERS' AND valid_to IS NULL
