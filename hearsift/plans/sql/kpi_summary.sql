SELECT * EXCLUDE (weeks, channel) FROM ({{headline_cards}}) WHERE weeks = 8 AND channel = 'all'
