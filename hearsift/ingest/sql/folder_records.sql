WITH files AS (FROM ({{described_files}}) WHERE is_selected) FROM ({{parsed_records}})
