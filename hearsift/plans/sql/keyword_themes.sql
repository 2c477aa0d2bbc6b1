WITH RECURSIVE mentions AS (
    SELECT DISTINCT processed_id, keyword
    FROM (SELECT *, unnest(extracted_keywords) AS keyword FROM processed_feedback)
    WHERE sentiment = 'negative' AND length(keyword) > 2
),
sizes AS (SELECT keyword, count() AS result_count FROM mentions GROUP BY ALL),
partners AS (
    SELECT keyword, first(other ORDER BY n DESC, other) AS partner
    FROM (
        SELECT a.keyword, b.keyword AS other, count() AS n
        FROM mentions a JOIN mentions b USING (processed_id)
        WHERE a.keyword != b.keyword
        GROUP BY ALL
    )
    GROUP BY ALL
),
reached (keyword, other) AS (
    SELECT keyword, keyword FROM sizes
    UNION
    SELECT reached.keyword, partner FROM reached JOIN partners ON partners.keyword = other
),
-- Keywords are connected exactly if their chains of partners run into the same loop.
looping AS (
    SELECT partners.keyword
    FROM partners JOIN reached ON reached.keyword = partner AND other = partners.keyword
),
loops AS (
    SELECT keyword, ifnull(min(other) FILTER (other IN (FROM looping)), keyword) AS loop_name
    FROM reached
    GROUP BY keyword
)
SELECT
    keyword,
    result_count,
    partner,
    first(keyword) OVER (PARTITION BY loop_name ORDER BY result_count DESC, keyword) AS theme,
    count() OVER (PARTITION BY loop_name) AS theme_size
FROM sizes JOIN loops USING (keyword) LEFT JOIN partners USING (keyword)
