WITH flagged AS (
    SELECT *, row_number() OVER own AS place, stage IS DISTINCT FROM lag(stage) OVER own AS enters
    FROM opportunity_changes
    WHERE op IS DISTINCT FROM 'D'
    WINDOW own AS (PARTITION BY opp_id ORDER BY commit_ts NULLS FIRST, seqno)
), numbered AS (
    SELECT *, (count_if(enters) OVER (PARTITION BY opp_id ORDER BY place))::INT AS spell_no
    FROM flagged
), spells AS (
    SELECT opp_id, spell_no, stage, first(commit_ts ORDER BY place) AS entered_at,
        last(amount_usd ORDER BY place) AS amount_usd
    FROM numbered GROUP BY ALL
)
SELECT *, lead(stage) OVER own AS next_stage, lead(entered_at) OVER own AS left_at,
    (left_at::DATE - entered_at::DATE)::INT AS days_in_stage
FROM spells
WINDOW own AS (PARTITION BY opp_id ORDER BY spell_no)
