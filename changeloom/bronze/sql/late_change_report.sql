SELECT seqno, order_id, op, commit_ts, loaded_at,
    max(commit_ts) OVER (ORDER BY loaded_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS watermark_ts,
    (epoch_us(watermark_ts) - epoch_us(commit_ts)) // 1000000 AS behind_seconds,
    row_number() OVER (PARTITION BY order_id ORDER BY commit_ts DESC NULLS LAST, seqno DESC) = 1
        AS is_last
FROM (SELECT DISTINCT * FROM cdc_orders)
QUALIFY commit_ts <= watermark_ts
