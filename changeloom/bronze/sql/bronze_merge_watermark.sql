WITH first_run AS (
    SELECT *, TIMESTAMP '2025-03-01' AS merged_at FROM cdc_orders
    WHERE loaded_at < '2025-03-01' AND commit_ts > '1970-01-01'
    QUALIFY op IS DISTINCT FROM 'D'
        AND row_number() OVER (PARTITION BY order_id ORDER BY commit_ts DESC, seqno DESC) = 1
), second_run AS (
    SELECT * FROM (
        SELECT * FROM first_run
        UNION ALL
        SELECT *, TIMESTAMP '2025-05-01' FROM cdc_orders
        WHERE loaded_at < '2025-05-01'
            AND commit_ts > (SELECT coalesce(max(commit_ts), '1970-01-01') FROM first_run))
    QUALIFY op IS DISTINCT FROM 'D'
        AND row_number() OVER (PARTITION BY order_id ORDER BY commit_ts DESC, seqno DESC) = 1
)
SELECT order_id, customer_id, order_date, status, total_amount, notes, seqno, op, commit_ts,
    merged_at
FROM (
    SELECT * FROM second_run
    UNION ALL
    SELECT *, TIMESTAMP '2025-07-01' FROM cdc_orders
    WHERE commit_ts > (SELECT coalesce(max(commit_ts), '1970-01-01') FROM second_run))
QUALIFY op IS DISTINCT FROM 'D'
    AND row_number() OVER (PARTITION BY order_id ORDER BY commit_ts DESC, seqno DESC) = 1
