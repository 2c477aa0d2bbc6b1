SELECT
    * REPLACE (
        EXISTS (
            FROM alert_acks ack
            WHERE ack.week_start = alert.week_start AND ack.topic_label = alert.topic_label
        ) AS is_acknowledged
    )
FROM ({{spike_alerts_build}}) alert
