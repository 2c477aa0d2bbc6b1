SELECT
    rpad(dayname(feedback_date), 9, ' ') AS day_name,
    (isodow(feedback_date) % 7)::INT AS day_num,
    count() AS total_feedback,
    {{mean_score}} AS avg_sentiment
FROM ({{pairs}})
WHERE feedback_date NOTNULL
GROUP BY ALL
