"""paysentry: a PySpark library for an online shop's payments and fraud platform.

Raw landing files become traceable Bronze tables, typed and validated Silver
tables with a quarantine, reconciled Gold aggregates, key-value, document,
graph and vector views, Structured Streaming jobs, change-data handling, and
distributed chargeback models with monitoring.  Every operator is a
``DataFrame -> DataFrame`` function on stock Apache Spark.
"""

__all__ = ["session"]
