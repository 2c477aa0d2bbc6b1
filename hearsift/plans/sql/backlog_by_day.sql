WITH stays AS (
    SELECT
        source,
        (ingested_at AT TIME ZONE 'UTC')::DATE AS entered,
        (min(processed_at) AT TIME ZONE 'UTC')::DATE AS processed
    FROM raw_feedback LEFT JOIN processed_feedback USING (feedback_id)
    GROUP BY feedback_id, source, ingested_at
),
entries AS (SELECT source, entered AS queue_day, count() AS n FROM stays GROUP BY ALL),
departures AS (
    SELECT source, greatest(entered, processed) AS queue_day, count() AS n
    FROM stays WHERE processed NOTNULL GROUP BY ALL
)
SELECT
    *,
    (sum(entered_count - left_count) OVER (PARTITION BY source ORDER BY queue_day))::BIGINT
        AS backlog
FROM (
    SELECT
        source,
        queue_day,
        ifnull(entries.n, 0) AS entered_count,
        ifnull(departures.n, 0) AS left_count
    FROM entries FULL JOIN departures USING (source, queue_day)
)
