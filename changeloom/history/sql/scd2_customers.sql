SELECT DISTINCT customer_id, customer_code, full_name, email, country, created_at, valid_from,
    valid_to, md5(customer_id || '/' || valid_from) AS scd_id
FROM snapshot_versions JOIN cdc_customers USING (seqno)
WHERE source_table = 'CUSTOMERS'
