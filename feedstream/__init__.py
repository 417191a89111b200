"""feedstream: Spark-native ingestion and analytics for wiki-edit and social-media feeds.

Raw feed lines are landed as Parquet logs; Spark executors decode, validate,
number, replay and deliver them with built-in DataFrame expressions, in batch
jobs and Structured Streaming queries alike.
"""

__version__ = "0.1.0"
