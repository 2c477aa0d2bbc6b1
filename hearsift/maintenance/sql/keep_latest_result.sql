SELECT feedback_id, * EXCLUDE (feedback_id)
FROM ({{plans/latest_results}})
JOIN (SELECT feedback_id, count() - 1 AS results_dropped FROM processed_feedback GROUP BY ALL)
    USING (feedback_id)
