WITH counts AS (
    SELECT week_start, topic_label, product_name, count() AS n
    FROM ({{pairs}}) WHERE week_start NOTNULL GROUP BY ALL
),
spikes AS (
    SELECT week_start, topic_label, lag(week_start) OVER weeks AS earlier_week
    FROM (SELECT week_start, topic_label, sum(n) AS total FROM counts GROUP BY ALL)
    WINDOW weeks AS (PARTITION BY topic_label ORDER BY week_start)
    QUALIFY total > lag(total) OVER weeks
),
compared AS (
    SELECT now.* EXCLUDE (n), now.n AS current_count, ifnull(earlier.n, 0) AS previous_count
    FROM counts now
    JOIN spikes USING (week_start, topic_label)
    LEFT JOIN counts earlier
        ON earlier.week_start = earlier_week
        AND earlier.topic_label = now.topic_label
        AND earlier.product_name = now.product_name
)
SELECT
    week_start,
    topic_label,
    (row_number() OVER (
        PARTITION BY week_start, topic_label ORDER BY previous_count - current_count, product_name
    ))::INT AS driver_rank,
    product_name,
    current_count,
    previous_count
FROM compared
WHERE product_name NOTNULL AND current_count > previous_count
QUALIFY driver_rank <= 3
