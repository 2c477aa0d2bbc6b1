SELECT
    topic_label,
    '23 Jun–29 Jun' AS week_label,
    '+' || round(100 * (current_count - previous_count) / nullif(previous_count, 0))::BIGINT || '%'
        AS delta_label,
    severity,
    current_count,
    previous_count
FROM ({{vw_topic_spikes}})
WHERE current_count > previous_count
