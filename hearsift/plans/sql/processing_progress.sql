SELECT
    count() AS total_raw,
    sum(is_processed::INT)::BIGINT AS processed,
    sum((NOT is_processed)::INT)::BIGINT AS pending,
    (round(10000 * processed / total_raw) / 100)::DECIMAL(5, 2) AS processing_pct
FROM raw_feedback
