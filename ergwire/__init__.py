"""ergwire: energy-industry news analytics on Spark.

Turns landed feed documents and article pages into a deduplicated,
enriched article table, and derives the reports read from it: daily
sentiment and volume, headline figures, entity and term rankings, feed
health, topic tags and exports. Every operation is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["schemas"]
