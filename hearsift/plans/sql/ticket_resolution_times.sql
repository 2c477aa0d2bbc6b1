WITH handled AS (
    SELECT
        topic_label,
        grade,
        resolved_at,
        if(resolved_at >= opened_at, epoch_us(resolved_at) - epoch_us(opened_at), NULL) AS duration
    FROM ({{tickets}})
    JOIN ({{latest_outcomes}}) USING (feedback_id)
    LEFT JOIN ({{latest_results}}) USING (feedback_id)
)
SELECT
    topic_label,
    grade,
    count() AS ticket_count,
    count() FILTER (resolved_at ISNULL) AS open_count,
    count(duration) AS timed_count,
    sum(duration)::DOUBLE / count(duration) / 3600000000 AS mean_hours,
    list_sort(list(duration))[(count(duration) + 1) // 2] / 3600000000 AS median_hours,
    list_sort(list(duration))[(9 * count(duration) + 9) // 10] / 3600000000 AS p90_hours
FROM handled
GROUP BY ALL
