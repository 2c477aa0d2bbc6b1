WITH votes AS (
    SELECT feedback_id, if(kind = 'positive', 1, -1) AS vote
    FROM ({{words}}) JOIN (SELECT DISTINCT lower(term) AS word, kind FROM cue_terms) USING (word)
    WHERE kind IN ('positive', 'negative')
)
SELECT
    feedback_id,
    CASE sign(sum(vote)) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END
        AS sentiment,
    ifnull(round(1000 * sum(vote) / count()) / 1000, 0)::DECIMAL(4, 3) AS sentiment_score
FROM raw_feedback LEFT JOIN votes USING (feedback_id)
GROUP BY feedback_id
