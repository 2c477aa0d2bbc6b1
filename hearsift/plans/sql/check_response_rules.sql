WITH responses AS (
    SELECT
        *,
        feedback_id NOTNULL AND feedback_id NOT IN (SELECT feedback_id FROM raw_feedback)
            AS dangling,
        topic_label NOT IN ({{topic_list}}) AS unlisted
    FROM model_responses
)
SELECT DISTINCT response_id, broken[1] AS column_name, broken[2] AS rule
FROM (
    SELECT
        response_id,
        unnest([
            if(feedback_id ISNULL, ['feedback_id', 'not_null'], NULL),
            if(sentiment ISNULL, ['sentiment', 'not_null'], NULL),
            if(topic_label ISNULL, ['topic_label', 'not_null'], NULL),
            if(dangling, ['feedback_id', 'reference'], NULL),
            if(sentiment NOT IN ('positive', 'neutral', 'negative'), ['sentiment', 'domain'], NULL),
            if(unlisted, ['topic_label', 'domain'], NULL),
            if(abs(sentiment_score) >= 1.0005, ['sentiment_score', 'range'], NULL),
            if(abs(topic_confidence - 0.5) >= 0.5005, ['topic_confidence', 'range'], NULL),
            if(length(sentiment) > 20, ['sentiment', 'length'], NULL),
            if(length(topic_label) > 100, ['topic_label', 'length'], NULL),
            if(length(ai_model_used) > 100, ['ai_model_used', 'length'], NULL)
        ]) AS broken
    FROM responses
)
WHERE broken NOTNULL
