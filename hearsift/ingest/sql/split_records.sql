SELECT
    file_path,
    row_number() OVER (PARTITION BY file_path ORDER BY record_id) AS record_no,
    regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
        .list_transform(lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell))
        .list_transform(
            lambda cell: if(
                cell IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, cell
            )
        ) AS cells
FROM export_records
