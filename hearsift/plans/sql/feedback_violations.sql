-- The (column_name, rule) of each feedback rule that a row breaks.
list_filter(
    [
        if(source ISNULL, ['source', 'not_null'], NULL),
        if(raw_text ISNULL, ['raw_text', 'not_null'], NULL),
        if(
            source NOT IN
                ('amazon_review', 'twitter', 'support_ticket', 'yelp', 'clothing_review', 'manual'),
            ['source', 'domain'],
            NULL
        ),
        if(rating < 0.95 OR rating >= 5.05, ['rating', 'range'], NULL),
        if(length(source) > 50, ['source', 'length'], NULL),
        if(length(source_id) > 100, ['source_id', 'length'], NULL),
        if(length(author) > 200, ['author', 'length'], NULL),
        if(length(product_name) > 300, ['product_name', 'length'], NULL)
    ],
    lambda broken: broken NOTNULL
)
