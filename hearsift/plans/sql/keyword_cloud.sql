SELECT
    *,
    CASE
        WHEN keyword_rank <= 3 THEN 'xl'
        WHEN keyword_rank <= 7 THEN 'lg'
        WHEN keyword_rank <= 11 THEN 'md'
        ELSE 'sm'
    END AS size
FROM (
    SELECT
        keyword,
        (row_number() OVER (ORDER BY count() DESC, keyword))::INT AS keyword_rank,
        count() AS frequency
    FROM (SELECT *, unnest(extracted_keywords) AS keyword FROM ({{dashboard_pairs}}))
    WHERE sentiment = 'negative' AND length(keyword) > 2
    GROUP BY keyword
)
WHERE keyword_rank <= 20
