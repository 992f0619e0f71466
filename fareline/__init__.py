"""fareline: ride-operations reports on Apache Spark.

From a raw trip delivery log and its dimension, aggregate and target tables,
the library reports fares and revenue, demand by month and day type, ratings,
rider history and repeat behaviour, city rankings and performance against
targets; it validates and merges the raw deliveries, in batch and as a stream.
"""

__version__ = "0.1.0"
