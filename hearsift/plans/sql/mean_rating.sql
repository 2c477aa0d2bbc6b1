(round(100 * sum(rating) / count(rating)) / 100)::DECIMAL(3, 2)
