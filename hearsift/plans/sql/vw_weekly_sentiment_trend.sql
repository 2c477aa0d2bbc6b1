SELECT week_start, source, {{sentiment_figures}}
FROM ({{pairs}})
WHERE week_start NOTNULL
GROUP BY week_start, source
