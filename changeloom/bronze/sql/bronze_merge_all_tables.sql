SELECT source_table, row_id, seqno, op, commit_ts FROM admitted_current
