"""ratewise: review analytics and product recommendation on Apache Spark.

The library cleans a product-review export, numbers users and products,
fits a non-negative matrix-factorisation model with MLlib, ranks products
for every user, ingests review events from a message topic into a
checkpointed JSON-lines log with Structured Streaming, and answers
per-user and recent-activity lookups. Every function takes and returns
DataFrames; callers own the SparkSession.
"""

__version__ = "0.1.0"
