SELECT stage_id, broken[1] AS column_name, broken[2] AS rule
FROM (SELECT stage_id, unnest({{feedback_violations}}) AS broken FROM staged_feedback)
