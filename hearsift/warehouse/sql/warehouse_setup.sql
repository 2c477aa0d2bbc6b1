WITH counts AS (
    SELECT 'raw_feedback' AS table_name, to_json(n) AS by_column
    FROM (SELECT count(COLUMNS(*)) FROM raw_feedback) n
    UNION ALL
    SELECT 'processed_feedback', to_json(n)
    FROM (SELECT count(COLUMNS(*)) FROM processed_feedback) n
    UNION ALL
    SELECT 'run_log', to_json(n) FROM (SELECT count(COLUMNS(*)) FROM run_log) n
),
layouts AS (
    SELECT table_name, json_keys(by_column) AS names, by_column FROM counts
    UNION ALL
    SELECT
        'weekly_summary',
        ['summary_id', 'week_start', 'source', 'total_feedback', 'positive_count', 'neutral_count',
            'negative_count', 'positive_pct', 'negative_pct', 'avg_sentiment_score', 'top_topic',
            'top_topic_count', 'computed_at'],
        NULL
    UNION ALL
    SELECT
        'topic_spike_alerts',
        ['alert_id', 'detected_at', 'week_start', 'topic_label', 'current_count', 'previous_count',
            'pct_change', 'severity', 'is_acknowledged'],
        NULL
)
SELECT
    table_name,
    column_name,
    list_position(names, column_name) AS column_no,
    ifnull((by_column ->> column_name)::BIGINT, 0) AS non_null_count
FROM (SELECT *, unnest(names) AS column_name FROM layouts)
