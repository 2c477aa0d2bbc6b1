SELECT
    feedback_id, source, raw_text, rating, author, feedback_date, product_name, ingested_at,
    sentiment, sentiment_score, topic_label, topic_confidence, extracted_keywords, summary_sentence,
    processed_at, ai_model_used, week_start,
    make_date(year(feedback_date), month(feedback_date), 1) AS month_start,
    year(feedback_date)::INT AS feedback_year,
    month(feedback_date)::INT AS feedback_month,
    (isodow(feedback_date) % 7)::INT AS day_of_week,
    list_position(['negative', 'neutral', 'positive'], sentiment) - 2 AS sentiment_numeric,
    1 - (topic_confidence < 0.8)::INT AS is_high_confidence
FROM ({{pairs}})
