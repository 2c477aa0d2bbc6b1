FROM ({{union_sources}}) WHERE source = 'amazon_review'
