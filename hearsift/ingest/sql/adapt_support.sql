FROM ({{union_sources}}) WHERE source = 'support_ticket'
