WITH early AS (
    WITH counted AS (
        FROM ({{plans/pairs}}) WHERE processed_at < TIMESTAMPTZ '2025-06-18 00:00:00+00'
    )
    FROM ({{plans/topic_changes}})
),
detections AS (
    SELECT *, 1 AS run FROM early UNION ALL SELECT *, 2 FROM ({{plans/all_topic_changes}})
),
alerts AS (
    SELECT * EXCLUDE (run), min(run) OVER alert AS first_run
    FROM detections
    WHERE pct_change > 0
    WINDOW alert AS (PARTITION BY week_start, topic_label)
    QUALIFY run = max(run) OVER alert
)
SELECT
    * EXCLUDE (first_run),
    first_run = 1 AND EXISTS (
        FROM alert_acks ack
        WHERE ack.week_start = alerts.week_start
            AND ack.topic_label = alerts.topic_label
            AND acknowledged_at < TIMESTAMPTZ '2025-06-18 00:00:00+00'
    ) AS is_acknowledged,
    first_run
FROM alerts
