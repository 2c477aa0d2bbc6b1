SELECT
    priority,
    grade,
    count() AS ticket_count,
    (round(10000 * count() / sum(count()) OVER (PARTITION BY priority)) / 100)::DECIMAL(5, 2)
        AS pct_of_priority
FROM ({{route_ticket_priority}}) JOIN ({{latest_outcomes}}) USING (feedback_id)
WHERE grade NOTNULL
GROUP BY priority, grade
