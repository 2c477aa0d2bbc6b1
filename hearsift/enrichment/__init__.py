"""Enrich feedback with sentiment, topic, keywords and a summary, and store the results."""
