-- Each file with its layout, its header names, and the names that its layout reads, in the order
-- source_id, raw_text, rating, author, feedback_date, product_name.
WITH layouts (place, layout, hint, source, wanted) AS (
    VALUES
        (1, 'amazon', 'amazon', 'amazon_review',
            ['Id', 'Text', 'Score', 'ProfileName', 'Time', 'ProductId']),
        (2, 'twitter', 'twitter|airline', 'twitter',
            ['tweet_id', 'text', NULL, 'name', NULL, 'airline']),
        (3, 'support', 'support|ticket', 'support_ticket',
            ['Ticket ID', 'Ticket Description', 'Customer Satisfaction Rating', 'Customer Name',
                'Date of Purchase', 'Product Purchased']),
        (4, 'yelp', 'yelp', 'yelp',
            ['review_id', 'text', 'stars', 'user_id', 'date', 'business_id']),
        (5, 'clothing', 'clothing|ecommerce', 'clothing_review',
            [NULL, 'Review Text', 'Rating', NULL, NULL, 'Division Name']),
        (6, 'sample', '', 'manual',
            ['source_id', 'raw_text', 'rating', 'author', 'feedback_date', 'product_name'])
)
SELECT
    file_path,
    regexp_full_match(file_path, '[^/]*\.csv') AS is_selected,
    layout,
    source,
    wanted,
    list_transform(
        regexp_extract_all(',' || header_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
    ) AS header
FROM export_files
JOIN layouts ON regexp_matches(lower(parse_filename(file_path, true, 'forward_slash')), hint)
QUALIFY place = min(place) OVER (PARTITION BY file_path)
