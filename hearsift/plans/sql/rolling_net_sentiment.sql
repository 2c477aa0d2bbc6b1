WITH weeks AS (
    SELECT
        week_start,
        (round(1000 * sum(vote) / count()) / 1000)::DECIMAL(5, 3) AS net_score,
        (round(1000 * sum(2 * vote - 1) / count()) / 1000)::DECIMAL(5, 3) AS weekly_score
    FROM (
        SELECT week_start, (sentiment = 'positive')::INT - (sentiment = 'negative')::INT AS vote
        FROM ({{dashboard_pairs}})
    )
    GROUP BY ALL
)
SELECT
    *,
    (round(1000 * sum(weekly_score) OVER four / count() OVER four) / 1000)::DECIMAL(5, 3)
        AS rolling_score
FROM weeks
WINDOW four AS (ORDER BY week_start ROWS 3 PRECEDING)
