SELECT DISTINCT activity_id, activity_ts, activity_ts::DATE AS activity_date,
    * EXCLUDE (activity_id, activity_ts)
FROM crm_activities
