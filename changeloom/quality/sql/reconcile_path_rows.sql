WITH synced AS (
    SELECT try_cast(regexp_extract(j->>'CustomerId', '^-?\d+$') AS BIGINT) AS customer_id, sync_id,
        list_transform(['$.CustomerCode', '$.FullName', '$.Email', '$.Country'],
            lambda path: if(json_type(j, path) = 'VARCHAR', json_extract_string(j, path), NULL))
            AS theirs
    FROM (SELECT *, if(json_valid(payload), payload, '{}') AS j FROM sync_records)
    WHERE source_table = 'CUSTOMERS' AND customer_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id ORDER BY sync_id DESC, emitted_at DESC, record_id DESC)
), replica AS (
    SELECT customer_id, [customer_code, full_name, email, country] AS ours FROM current_customers
)
SELECT customer_id,
    CASE WHEN theirs IS NULL THEN 'ONLY_REPLICA' WHEN ours IS NULL THEN 'ONLY_SYNC'
        WHEN ours IS DISTINCT FROM theirs THEN 'DIFFERENT' ELSE 'SAME' END AS status,
    list_filter(['customer_code', 'full_name', 'email', 'country'],
        lambda name, i: ours IS NOT NULL AND theirs IS NOT NULL AND ours[i] IS DISTINCT FROM theirs[i])
        AS differing_columns,
    sync_id
FROM replica FULL JOIN synced USING (customer_id)
