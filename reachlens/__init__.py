"""Segmented engagement analytics on Spark.

Learns, for every segment of posts (platform, post type), how much likes,
comments and shares each contribute to reach; prepares features, flags and
explains trending posts, scores and validates held-out posts, and reports
correlations and summaries. Every result is a Spark DataFrame.

Layout:

* ``functions``  - column expressions (feature transforms, labels).
* ``operators``  - DataFrame-to-DataFrame building blocks (quantiles, least
  squares, splits, scoring, trends, reports).
* ``sources``    - reading and writing tables, export ingest, named tables, model storage.
* ``plans``      - the end-user jobs: each takes a Spark session and the folder
  holding the tables and returns a DataFrame.
* ``streaming``  - Structured Streaming versions of ingest, upsert, weights and
  trend flags.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
