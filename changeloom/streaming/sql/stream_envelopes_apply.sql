SELECT source_table, row_id, seqno, op, commit_ts
FROM all_current SEMI JOIN envelope_fields USING (source_table)
