SELECT *, feedback_date - (isodow(feedback_date) - 1)::INT AS week_start
FROM raw_feedback JOIN processed_feedback USING (feedback_id)
