FROM ({{all_topic_changes}}) WHERE week_start = DATE '2025-06-23'
