SELECT
    file_path,
    is_selected,
    layout,
    source,
    list_sort(list_filter(wanted, lambda name: NOT list_contains(header, name))) AS absent_columns
FROM ({{described_files}})
