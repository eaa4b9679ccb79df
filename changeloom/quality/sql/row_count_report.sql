SELECT 'BRONZE' AS layer, source_table, count(row_id) AS row_count,
    if(row_count = 0, 'WARN: empty', 'PASS') AS status, row_count >= 1 AS meets_minimum
FROM source_tables LEFT JOIN all_current USING (source_table)
GROUP BY source_table
