-- Replays each opportunity's calls one at a time.
WITH RECURSIVE turns AS (
    SELECT call_id, opp_id, new_status,
        row_number() OVER (PARTITION BY opp_id ORDER BY call_id) AS turn
    FROM proc_calls WHERE proc_name = 'update_stage'
), replayed (opp_id, turn, outcome, stage_before, stage_after) AS (
    SELECT opp_id, 0::BIGINT, NULL::TEXT, NULL::TEXT, stage FROM current_opportunities
    UNION ALL
    SELECT t.opp_id, t.turn,
        CASE WHEN new_status IS NULL THEN 'invalid'
            WHEN r.stage_after = 'Won' AND new_status != 'Won' THEN 'won_is_final'
            ELSE 'updated' END AS verdict,
        r.stage_after, if(verdict = 'updated', new_status, r.stage_after)
    FROM replayed r JOIN turns t ON t.opp_id = r.opp_id AND t.turn = r.turn + 1
)
SELECT call_id, opp_id, coalesce(outcome, 'not_found') AS outcome, stage_before, stage_after
FROM turns LEFT JOIN replayed USING (opp_id, turn)
