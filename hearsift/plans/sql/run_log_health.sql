SELECT
    date_trunc('week', run_started_at AT TIME ZONE 'UTC')::DATE AS week_start,
    triggered_by,
    count() AS run_count,
    count() FILTER (status = 'success') AS success_count,
    count() FILTER (status = 'failed') AS failed_count,
    count() FILTER (status = 'running') AS running_count,
    sum(ifnull(rows_ingested, 0))::BIGINT AS rows_ingested,
    sum(ifnull(rows_processed, 0))::BIGINT AS rows_processed,
    sum(ifnull(rows_failed, 0))::BIGINT AS rows_failed,
    avg(epoch_us(run_completed_at) - epoch_us(run_started_at)) / 1e6 AS avg_seconds
FROM run_log
GROUP BY ALL
