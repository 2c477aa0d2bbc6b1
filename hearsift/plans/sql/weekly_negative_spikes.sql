WITH weeks AS (
    SELECT week_start, count() AS total, {{negative_share}} AS neg_pct FROM ({{pairs}}) GROUP BY ALL
)
SELECT
    *,
    ifnull(neg_pct - prev_neg_pct, 0)::DECIMAL(5, 2) AS delta_pct,
    CASE
        WHEN neg_pct < ifnull(prev_neg_pct, 0) + 5 THEN '✅ NORMAL'
        WHEN neg_pct < ifnull(prev_neg_pct, 0) + 15 THEN '⚠️  WATCH'
        ELSE '🚨 SPIKE'
    END AS status
FROM (SELECT *, lag(neg_pct) OVER (ORDER BY week_start NULLS LAST) AS prev_neg_pct FROM weeks)
