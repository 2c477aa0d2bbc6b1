SELECT
    feedback_id,
    regexp_replace(raw_text, '[\pZ\t-\r\x{85}]+', ' ', 'g')
        .regexp_replace('^ | $', '', 'g')
        .regexp_replace('([.!?]) .*', '\1')
        .nullif('') AS summary_sentence
FROM raw_feedback
