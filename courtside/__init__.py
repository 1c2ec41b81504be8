"""courtside: basketball box-score analytics on Apache Spark.

The library turns fetched game pages, box-score JSON and season statistics
pages into validated league tables, keeps those tables current with
idempotent upserts (in batch or with Structured Streaming), and computes the
league reports -- player game lines, player season totals/averages/highs,
shooting efficiency and team records -- as DataFrame plans over every player
and team at once.

Layout:

* ``functions``  column expressions (exact rounding, value cleaning, name matching)
* ``sources``    table readers, document parsers and the JDBC connector
* ``operators``  set-based building blocks (classification, calendar, keys, merge, checks)
* ``plans``      report and ingest plans built from those blocks
* ``streaming``  Structured Streaming variants of the ingest plans
* ``jobs``       runnable jobs ``job(spark, tables_dir, ...) -> DataFrame``
"""

__version__ = "0.1.0"
