"""cairn: product-telemetry and community analytics as Spark jobs.

Raw tracker events, dead letters, daily aggregates, cloud run records,
code-host and chat records, a plugin catalog and cloud address feeds go in;
staged, de-duplicated, history-aware tables and the analytics built on them
come out. Every job is a function of DataFrames built on Spark's public API.
"""

__version__ = "0.1.0"
