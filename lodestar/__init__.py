"""lodestar: a Spark-native sales warehouse.

Turns a flat order-line extract into a normalised order model and a snapshot of
that model into a star schema, with profiling, cleaning, integrity checks,
reports and loads, all as distributed DataFrame jobs.
"""

__version__ = "0.1.0"
