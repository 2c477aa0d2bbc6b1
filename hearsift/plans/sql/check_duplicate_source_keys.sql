SELECT
    source,
    source_id,
    count() AS row_count,
    count(DISTINCT raw_text) AS distinct_texts,
    min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at
FROM raw_feedback
GROUP BY ALL
HAVING count(source_id) > 1
