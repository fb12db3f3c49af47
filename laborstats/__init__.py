"""Spark-native analytics for monthly employment statistics.

The package loads padded, tab-separated statistical files into typed tables
(in batch or with Structured Streaming), decodes the sector, measure and month
held in series and period codes, computes the employment reports, checks data
quality, tracks revisions between releases, and publishes results as Spark
views and JSON exports.  Everything runs as DataFrame plans on Spark.

Sub-packages:

* ``functions`` -- Column expressions (code decoding, month labels, cleaning).
* ``sources``   -- file-line parsing, table storage, JDBC.
* ``operators`` -- reusable relational building blocks (monthly values,
  sector totals, newest-figure selection, size-checked joins).
* ``plans``     -- the reports and jobs, as DataFrame functions and as
  ``(spark, data_dir)`` jobs over a folder of Parquet tables.
* ``streaming`` -- incremental ingestion and live reports.
"""

__version__ = "0.1.0"
