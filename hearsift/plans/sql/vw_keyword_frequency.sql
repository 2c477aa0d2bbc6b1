SELECT keyword, sentiment, topic_label, count() AS frequency
FROM (SELECT *, unnest(extracted_keywords) AS keyword FROM processed_feedback)
WHERE length(keyword) > 2
GROUP BY ALL
