SELECT (row_number() OVER (
    ORDER BY loaded_at DESC, commit_ts DESC NULLS LAST, feed, seqno DESC))::INT AS row_no, *
FROM arrivals
QUALIFY row_no <= 50
