WITH layered (layer, source_table) AS (
    SELECT 'RAW', source_table FROM all_changes ANTI JOIN envelope_fields USING (source_table)
    UNION ALL SELECT 'RAW', source_table FROM raw_envelopes JOIN valid_envelopes USING (seqno)
    UNION ALL SELECT 'BRONZE', source_table FROM all_current
    UNION ALL SELECT 'SILVER', source_table FROM all_current
    WHERE source_table IN (SELECT source_table FROM tracked_values)
    UNION ALL SELECT 'GOLD', source_table FROM all_current
    WHERE source_table IN ('CUSTOMERS', 'PRODUCTS', 'ORDERS', 'ORDER_ITEMS')
)
SELECT layer, source_table, coalesce(n, 0) AS row_count,
    100 * count(n) OVER (PARTITION BY layer) / 15 AS coverage_pct
FROM (SELECT unnest(['RAW', 'BRONZE', 'SILVER', 'GOLD']) AS layer, source_table FROM source_tables)
LEFT JOIN (SELECT *, count(*) AS n FROM layered GROUP BY ALL) USING (layer, source_table)
