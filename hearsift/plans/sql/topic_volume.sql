SELECT
    topic_label,
    (row_number() OVER (ORDER BY feedback_count DESC, topic_label))::INT AS topic_rank,
    feedback_count,
    sentiment
FROM ({{topic_detail}})
QUALIFY topic_rank <= 7
