-- Every topic's change from week to week, among the pairs in the relation `counted`.
WITH counts AS (
    SELECT week_start, topic_label, count() AS n FROM counted WHERE week_start NOTNULL GROUP BY ALL
)
SELECT
    now.week_start,
    now.topic_label,
    now.n AS current_count,
    ifnull(earlier.n, 0) AS previous_count,
    (round(10000 * (now.n - earlier.n) / earlier.n) / 100)::DECIMAL(18, 2) AS pct_change,
    CASE
        WHEN current_count < previous_count + 20 THEN 'info'
        WHEN current_count < previous_count + 50 THEN 'warning'
        ELSE 'critical'
    END AS severity
FROM counts now
ASOF LEFT JOIN counts earlier
    ON now.topic_label = earlier.topic_label AND now.week_start > earlier.week_start
