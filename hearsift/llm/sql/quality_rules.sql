-- The counts of each document, and the rules that they break.
WITH docs AS (
    SELECT *,
           list_filter(
               string_split(text, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')
           ) AS lines
    FROM ({{document_words}})
),
stop_words AS (
    SELECT unnest(string_split(
        'the of and to a in is that it for was on with as be by are this have from '
        || 'der die und den von zu das sich mit auf für des ist im dem nicht ein eine '
        || 'de la le et les en un du une que est pour par avec qui dans pas au '
        || 'el y los se las del por con no una para su es al', ' '
    )) AS word
),
spellings AS (SELECT unnest([word, upper(word[1]) || word[2:]]) AS word FROM stop_words),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
),
windows AS (
    SELECT doc_id, place, word, lead(word) OVER own AS second, lead(word, 2) OVER own AS third
    FROM placed
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
),
twins AS (
    SELECT doc_id, place FROM windows
    WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM twins)
    GROUP BY doc_id
),
stops AS (SELECT doc_id, count(*) AS n FROM placed SEMI JOIN spellings USING (word) GROUP BY ALL),
counts AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats.n, 0) AS n_repeat_words,
           len(regexp_extract_all(text, '\p{Lu}')) AS n_capitals,
           len(list_filter(words, lambda w: regexp_matches(w, '\pL'))) AS n_letter_words,
           coalesce(stops.n, 0) AS n_stop_words,
           len(lines) AS n_lines,
           len(list_filter(lines, lambda l: regexp_matches(l, '^[[:space:]]*[-*•‣◦▪][[:space:]]')))
               AS n_bullet_lines,
           len(list_filter(lines, lambda l: regexp_matches(l, '(\.\.\.|…)[[:space:]]*$')))
               AS n_ellipsis_lines
    FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN stops USING (doc_id)
),
judged AS (
    SELECT *,
           concat_ws(
               ',',
               CASE WHEN n_words < 50 THEN 'too_short' END,
               CASE WHEN n_repeat_words > 0.5 * n_words THEN 'repeated_words' END,
               CASE WHEN word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words THEN 'word_length' END,
               CASE WHEN n_symbols > 0.1 * n_words THEN 'symbols' END,
               CASE WHEN n_capitals > 0.4 * word_chars THEN 'shouting' END,
               CASE WHEN n_letter_words < 0.7 * n_words THEN 'few_letter_words' END,
               CASE WHEN n_stop_words < 0.02 * n_words THEN 'few_stop_words' END,
               CASE WHEN n_dup_lines > 0.5 * n_lines THEN 'repeated_lines' END,
               CASE WHEN n_bullet_lines > 0.9 * n_lines THEN 'bullet_lines' END,
               CASE WHEN n_ellipsis_lines > 0.5 * n_lines THEN 'ellipsis_lines' END
           ) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules,
       n_capitals, n_letter_words, n_stop_words, n_lines, n_bullet_lines, n_ellipsis_lines
FROM judged
