SELECT
    trial.file_path,
    max_rows,
    count(record_no) AS records_read,
    count() FILTER (is_row) AS rows_kept,
    ifnull(sum(length(raw_text)) FILTER (is_row), 0)::BIGINT AS text_chars
FROM (
    SELECT file_path, unnest([50000, 20]) AS max_rows FROM ({{described_files}}) WHERE is_selected
) trial
LEFT JOIN ({{folder_records}}) taken ON taken.file_path = trial.file_path AND record_no <= max_rows
GROUP BY ALL
