WITH identified AS (
    SELECT *, try_cast(regexp_extract(
        json_extract_string(if(json_valid(payload), payload, '{}'), '$.' || id_field), '^-?\d+$'
    ) AS BIGINT) AS row_id
    FROM sync_records
    JOIN (VALUES ('CUSTOMERS', 'CustomerId'), ('PRODUCTS', 'ProductId'), ('ORDERS', 'OrderId'),
        ('ERP_EMPLOYEES', 'EmployeeId'), ('CRM_ACCOUNTS', 'AccountId')
    ) AS ids (source_table, id_field) USING (source_table)
)
SELECT source_table, row_id, record_id, sync_id, payload,
    count(*) OVER own AS record_count, count(DISTINCT sync_id) OVER own AS sync_count
FROM identified
WHERE row_id IS NOT NULL
WINDOW own AS (PARTITION BY source_table, row_id)
QUALIFY row_number() OVER (own ORDER BY sync_id DESC, emitted_at DESC, record_id DESC) = 1
