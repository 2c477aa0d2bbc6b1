SELECT
    *,
    (round(1000 * sum(avg_score) OVER four / count(avg_score) OVER four) / 1000)::DECIMAL(5, 3)
        AS rolling_4wk_avg
FROM (SELECT week_start, {{mean_score}} AS avg_score FROM ({{pairs}}) GROUP BY ALL)
WINDOW four AS (ORDER BY week_start NULLS LAST ROWS 3 PRECEDING)
