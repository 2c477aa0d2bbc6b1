SELECT
    week_start,
    series AS sentiment,
    count() AS total_feedback,
    (round(1000 * count() FILTER (pair.sentiment = series) / count()) / 10)::DECIMAL(4, 1) AS pct
FROM (SELECT *, unnest(['positive', 'negative']) AS series FROM ({{dashboard_pairs}})) pair
GROUP BY week_start, series
