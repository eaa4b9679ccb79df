WITH counted AS (
    SELECT source_table,
        (SELECT count(*) FROM all_current c WHERE c.source_table = t.source_table) AS bronze_count,
        nullif((SELECT count(*) FROM sync_records s WHERE s.source_table = t.source_table), 0)
            AS sync_count
    FROM source_tables t
)
SELECT *, if(sync_count IS NULL, 'MISSING', if(sync_count < bronze_count, 'UNDER', 'OK')) AS status
FROM counted
UNION ALL
SELECT 'TOTAL', sum(bronze_count)::BIGINT, coalesce(sum(sync_count), 0)::BIGINT, NULL FROM counted
