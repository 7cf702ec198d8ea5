"""Incremental retail warehouse on Apache Spark.

Raw text feeds of customers, products, orders, order items and user activity
are validated (rejects are quarantined with a reason), merged into keyed
validated tables, curated into a star schema (type 2 customers, type 1
products, a date dimension, an activity dimension and a sales fact) and
summarised into five KPI tables.  Every step is a DataFrame function, so the
same code runs as one batch over a whole feed or per micro-batch under
Structured Streaming.
"""

__version__ = "0.1.0"
