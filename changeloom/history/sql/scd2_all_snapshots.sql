SELECT source_table, row_id, valid_from, valid_to, seqno FROM snapshot_versions
