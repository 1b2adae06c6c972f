"""wardline: data quality, risk scoring and alerting for discharge feeds on Spark.

The library is a set of ``DataFrame -> DataFrame`` transformations:

* ``sources``   – typed readers for the discharge tables and the raw CSV feed lines.
* ``functions`` – small Column helpers (rounding, clipping, white space, dates).
* ``operators`` – reusable table operators: record versioning, cleaning, validation
  rules and gates, profiling, scorecards, tiers, factors and notes, sampling,
  metrics and the boosted-tree model.
* ``plans``     – the named jobs a data team runs, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` – Structured Streaming versions of the feed and alert jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
