"""Road-traffic analytics on Apache Spark, from raw position reports to curated tables."""

__version__ = "0.2.0"
