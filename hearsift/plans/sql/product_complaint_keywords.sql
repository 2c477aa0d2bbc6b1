WITH pairs AS ({{pairs}}),
counts AS (
    SELECT product_name, keyword, count() AS frequency
    FROM (SELECT *, unnest(extracted_keywords) AS keyword FROM pairs)
    WHERE sentiment = 'negative'
        AND length(keyword) > 3
        AND product_name IN (SELECT product_name FROM pairs GROUP BY ALL HAVING count() > 4)
    GROUP BY ALL
)
SELECT
    product_name,
    (row_number() OVER (PARTITION BY product_name ORDER BY frequency DESC, keyword))::INT
        AS keyword_rank,
    keyword,
    frequency
FROM counts
QUALIFY keyword_rank <= 5
