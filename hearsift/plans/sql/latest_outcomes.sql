SELECT *, if(staff_priority IN ('low', 'medium', 'high', 'critical'), staff_priority, NULL) AS grade
FROM ticket_outcomes
QUALIFY row_number() OVER (PARTITION BY feedback_id ORDER BY recorded_at DESC, outcome_id DESC) = 1
