WITH loads AS (
    SELECT source_table, loaded_at AS event_ts, if(op IS NULL, 'FULL_LOAD', 'CDC') AS load_type,
        loaded_at::DATE AS event_date, count(*) - count(bad_field) AS row_count,
        coalesce(sum(strlen(payload)) FILTER (bad_field IS NULL), 0)::BIGINT AS bytes_loaded,
        count(bad_field) AS rejected_count, min(seqno) FILTER (bad_field IS NOT NULL) AS first_bad
    FROM raw_envelopes JOIN envelope_verdicts USING (seqno)
    GROUP BY ALL
)
SELECT * EXCLUDE (first_bad),
    CASE 0 WHEN rejected_count THEN 'SUCCESS' WHEN row_count THEN 'FAILED' ELSE 'PARTIAL' END
        AS status,
    rejected_count || ' with missing or unreadable fields, first at seqno ' || first_bad
        AS error_msg,
    md5(concat_ws('/', source_table, event_ts, load_type)) AS event_id
FROM loads
