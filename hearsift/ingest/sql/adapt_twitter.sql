FROM ({{union_sources}}) WHERE source = 'twitter'
