SELECT
    source,
    count() AS total,
    count() FILTER (sentiment = 'negative') AS negative,
    {{negative_share}} AS negative_pct,
    {{mean_score}} AS avg_score
FROM ({{pairs}})
GROUP BY ALL
