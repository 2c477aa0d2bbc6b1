WITH ranked AS (
    SELECT feedback_id, list(word ORDER BY n DESC, word)[:5] AS keywords
    FROM (SELECT feedback_id, word, count() AS n FROM ({{words}}) GROUP BY ALL)
    WHERE length(word) > 2 AND word NOT IN (SELECT lower(term) FROM cue_terms WHERE kind = 'stop')
    GROUP BY feedback_id
)
SELECT feedback_id, ifnull(keywords, []) AS extracted_keywords
FROM raw_feedback LEFT JOIN ranked USING (feedback_id)
