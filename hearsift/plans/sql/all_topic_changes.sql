WITH counted AS ({{pairs}}) FROM ({{topic_changes}})
