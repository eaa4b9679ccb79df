SELECT activity_ts::DATE AS activity_date, entity_type, activity_type,
    count(*) FILTER (loaded_at <= '2025-05-01 14:00:00') AS count_as_of,
    sum(amount_changed) FILTER (loaded_at <= '2025-05-01 14:00:00') AS amount_as_of,
    count(*) AS count_now, sum(amount_changed) AS amount_now
FROM (SELECT DISTINCT * FROM crm_activities)
GROUP BY ALL
