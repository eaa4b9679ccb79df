WITH images AS (
    SELECT DISTINCT seqno, order_id, commit_ts, if(op = 'D', NULL, struct_pack(
        status, total_amount, payload := concat(
            '{"ORDER_ID":', order_id, ',"CUSTOMER_ID":', customer_id, ',"ORDER_DATE":"', order_date,
            '","STATUS":', to_json(status), ',"TOTAL_AMOUNT":', total_amount,
            ',"NOTES":' || to_json(notes), '}'))) AS new
    FROM cdc_orders
), paired AS (
    SELECT *, lag(new) OVER (PARTITION BY order_id ORDER BY commit_ts NULLS FIRST, seqno) AS old
    FROM images
)
SELECT seqno, order_id, if(old IS NULL, 'INSERT', 'UPDATE') AS dml_action,
    old.status AS old_status, new.status AS new_status, old.total_amount AS old_total,
    new.total_amount AS new_total, old.payload AS old_payload, new.payload AS new_payload
FROM paired
WHERE new IS NOT NULL
