WITH aged AS (
    SELECT (DATE '2025-06-23' - week_start) // 7 AS age, sentiment FROM ({{pairs}})
),
spans AS (
    SELECT
        weeks,
        count() FILTER (age BETWEEN 1 AND weeks)::HUGEINT AS period,
        count() FILTER (age BETWEEN 1 AND weeks AND sentiment = 'positive') AS period_hits,
        count() FILTER (age > weeks)::HUGEINT AS earlier,
        count() FILTER (age > weeks AND sentiment = 'positive') AS earlier_hits,
        count() FILTER (age = 0)::HUGEINT AS this_week,
        count() FILTER (age = 0 AND sentiment = 'negative') AS this_week_hits,
        count() FILTER (age = 1)::HUGEINT AS last_week,
        count() FILTER (age = 1 AND sentiment = 'negative') AS last_week_hits
    FROM (SELECT unnest([4, 8, 12]) AS weeks) LEFT JOIN aged ON age <= 2 * weeks
    GROUP BY ALL
)
SELECT
    weeks,
    (round(
        1000 * (period_hits * earlier - earlier_hits * period) / nullif(period * earlier, 0)
    ) / 10)::DECIMAL(4, 1) AS positive_delta,
    (round(
        1000 * (this_week_hits * last_week - last_week_hits * this_week)
        / nullif(this_week * last_week, 0)
    ) / 10)::DECIMAL(4, 1) AS negative_delta
FROM spans
