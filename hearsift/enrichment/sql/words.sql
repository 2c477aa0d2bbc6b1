SELECT feedback_id, unnest(regexp_extract_all(lower(raw_text), '[\pL\p{Nd}]+')) AS word
FROM raw_feedback
