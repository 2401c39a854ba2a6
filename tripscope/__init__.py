"""tripscope: Spark-native analytics over large tables of taxi trip records.

The package is organised by role:

* ``functions``  - per-trip measures and calendar keys as Spark ``Column`` expressions;
* ``operators``  - reusable DataFrame-in, DataFrame-out building blocks (grouped means,
  top-k, correlation, cleaning, zone lookups, approximate statistics);
* ``sources``    - readers for trip files of drifting layouts, the zone lookup, and the
  CSV / Parquet / model writers;
* ``plans``      - the reports, the one-pass report jobs, the demand model, data-quality
  profiles and the month-partitioned ingest;
* ``streaming``  - Structured Streaming versions of the incremental reports;
* ``catalog``    - every named analysis as a function of ``(spark, table_folder)``.

Everything runs as built-in Spark SQL expressions and MLlib; no trip row is collected to
the Spark driver.
"""

__version__ = "0.1.0"
