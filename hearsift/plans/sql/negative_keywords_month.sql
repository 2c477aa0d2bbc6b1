SELECT keyword, count() AS frequency
FROM (SELECT *, unnest(extracted_keywords) AS keyword FROM ({{pairs}}))
WHERE sentiment = 'negative' AND feedback_date >= DATE '2025-06-01' AND length(keyword) > 3
GROUP BY ALL
ORDER BY frequency DESC, keyword
LIMIT 30
