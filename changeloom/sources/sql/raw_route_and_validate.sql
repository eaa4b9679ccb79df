SELECT seqno, coalesce(v.source_table, 'NONE') AS source_table,
    CASE WHEN v.source_table IS NULL THEN 'unrouted' WHEN bad_field IS NULL THEN 'valid'
        ELSE 'invalid' END AS outcome,
    if(bad_field IS NULL, row_id, NULL) AS row_id, bad_field
FROM envelope_objects LEFT JOIN envelope_verdicts v USING (seqno)
