-- The records of the relation `files`, which has the columns of described_files.
WITH picked AS (
    SELECT
        *,
        len(cells) > len(header) AS is_broken,
        list_transform(wanted, lambda name: cells[list_position(header, name)]) AS chosen,
        trim(chosen[3], ' ') AS rating_cell,
        trim(chosen[5], ' ') AS date_cell
    FROM ({{split_records}}) JOIN files USING (file_path)
),
dated AS (
    SELECT
        *,
        CASE
            WHEN layout = 'amazon' THEN
                if(
                    regexp_full_match(date_cell, '[+-]?\d+(\.\d+)?'),
                    try(DATE '1970-01-01' + floor(date_cell::DOUBLE / 86400)::INT),
                    NULL
                )
            WHEN regexp_full_match(date_cell, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}')
                THEN try_strptime(date_cell, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y'])::DATE
        END AS any_day
    FROM picked
)
SELECT
    file_path,
    record_no,
    source,
    chosen[1] AS source_id,
    left(chosen[2], 10000) AS raw_text,
    if(regexp_full_match(rating_cell, '[+-]?\d+(\.\d+)?'), try_cast(rating_cell AS DOUBLE), NULL)
        AS rating,
    chosen[4] AS author,
    if(year(any_day) BETWEEN 1678 AND 2261, any_day, NULL) AS feedback_date,
    chosen[6] AS product_name,
    is_broken,
    NOT is_broken AND regexp_matches(ifnull(chosen[2], ''), '[^\pZ\t-\r\x{85}]') AS is_row,
    length(chosen[2]) > 10000 AS was_cut,
    rating_cell,
    date_cell
FROM dated
