"""Report plans by subject: fares, demand, ratings, loyalty, targets, riders, quality, distributions, exports.

Each report is a function from DataFrames to a DataFrame. Module constants
ending in ``_SQL`` are DuckDB statements that state what a report returns,
used by the tests to check the Spark plans.
"""
