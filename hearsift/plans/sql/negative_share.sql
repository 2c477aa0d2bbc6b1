(round(10000 * count() FILTER (sentiment = 'negative') / count()) / 100)::DECIMAL(5, 2)
