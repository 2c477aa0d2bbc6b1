SELECT *, false AS is_acknowledged FROM ({{plans/all_topic_changes}}) WHERE pct_change > 0
