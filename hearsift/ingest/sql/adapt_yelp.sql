FROM ({{union_sources}}) WHERE source = 'yelp'
