"""crashlens: road-collision cleaning and analytics on Spark.

The package turns a raw crash feed and a raw person feed into clean, joined and
typed tables, and answers descriptive, audit, search and report queries over
them. Every job is a lazy Spark DataFrame plan built from Spark's own
functions; nothing passes whole tables through the driver.

Layout:

* ``functions`` - column expressions (timestamp and point parsing, rounding
  keys, great-circle distance, label lookups, seeded draws).
* ``sources`` - feed readers with declared schemas, current-version selection,
  staged CSV and Parquet outputs.
* ``operators`` - generic DataFrame operators (filters, profiles, statistics,
  imputation, joins, facets, search, report).
* ``plans`` - the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the feed jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
