FROM ({{plans/headline_cards}})
