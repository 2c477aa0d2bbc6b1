FROM ({{union_sources}}) WHERE source = 'clothing_review'
