FROM ({{union_sources}}) WHERE source = 'manual'
