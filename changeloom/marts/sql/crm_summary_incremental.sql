WITH known AS (
    SELECT runs.run_no, runs.run_at, account_id, stage, amount_usd
    FROM current_by_run seen
    JOIN opportunity_changes USING (seqno)
    JOIN runs ON seen.run_no <= runs.run_no
    WHERE source_table = 'CRM_OPPORTUNITIES'
    QUALIFY seen.run_no = max(seen.run_no) OVER (PARTITION BY runs.run_no, opp_id)
), accounts AS (
    SELECT run_no, account_id, region
    FROM current_by_run JOIN account_changes USING (seqno) WHERE source_table = 'CRM_ACCOUNTS'
), summaries AS (
    SELECT run_no, run_at, region, stage, count(*) AS opp_count, sum(amount_usd) AS total_amount_usd
    FROM known LEFT JOIN accounts USING (run_no, account_id)
    GROUP BY ALL
), flagged AS (
    SELECT *, (run_no - 1, opp_count, total_amount_usd) IS DISTINCT FROM
        lag((run_no, opp_count, total_amount_usd)) OVER (PARTITION BY region, stage ORDER BY run_no)
        AS altered
    FROM summaries
)
SELECT region, stage, opp_count, total_amount_usd,
    max(run_at) FILTER (altered) OVER (PARTITION BY region, stage) AS updated_at
FROM flagged
QUALIFY run_no = 3
