WITH winners AS (
    SELECT call_id, element_no, text['code'] AS customer_code, text FROM call_elements
    WHERE proc_name = 'upsert_customers' AND customer_code IS NOT NULL
        AND text['full_name'] IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_code ORDER BY call_id DESC, element_no DESC)
)
SELECT customer_id, customer_code, full_name, email, country, 'KEEP' AS merge_action
FROM current_customers ANTI JOIN winners USING (customer_code)
UNION ALL
SELECT customer_id, customer_code, text['full_name'], text['email'], text['country'], 'UPDATE'
FROM current_customers JOIN winners USING (customer_code)
UNION ALL
SELECT (SELECT coalesce(max(customer_id), 0) FROM cdc_customers)
        + row_number() OVER (ORDER BY call_id, element_no),
    customer_code, text['full_name'], text['email'], coalesce(text['country'], 'US'), 'INSERT'
FROM winners ANTI JOIN current_customers USING (customer_code)
