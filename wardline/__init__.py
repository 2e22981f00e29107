"""Hospital operations analytics on Spark.

The package turns four operational tables (departments, patients, admissions,
appointments) and a feed of admission changes into the reports, gold tables,
quality checks and layered storage a hospital data team maintains.

* ``functions``  - column expressions shared by many queries (stay length,
  18-week breach flag, age, age band, pressure score).
* ``operators``  - DataFrame-to-DataFrame building blocks and reports.
* ``sources``    - reading and writing tables: Parquet, CSV, JDBC, generators.
* ``plans``      - layer jobs (raw, bronze, silver, gold, publish) and loads.
* ``streaming``  - Structured Streaming jobs over the admission change feed.
* ``jobs``       - one function per named query, taking ``(spark, tables_dir)``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
