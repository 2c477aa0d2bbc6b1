SELECT
    topic_label,
    ai_model_used,
    count() AS result_count,
    min(processed_at) AS first_seen,
    max(processed_at) AS last_seen
FROM processed_feedback
WHERE topic_label NOT IN ({{topic_list}})
GROUP BY ALL
