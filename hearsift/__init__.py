"""Customer feedback analytics on Apache Spark.

Feedback from several channels is loaded into one table (`ingest`), labelled with sentiment, topic
and keywords (`enrichment`), and turned into trends, alerts and dashboard data (`plans`,
`snapshots`), in batches or continuously (`streaming`).
"""

__version__ = "0.1.0"
