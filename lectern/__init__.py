"""lectern: timetable compliance, sales warehouse and model jobs on Spark.

The package is a set of ``DataFrame -> DataFrame`` functions:

* ``lectern.functions`` - column expressions (text, dates, numbers).
* ``lectern.operators`` - generic relational helpers (keep-first, rates,
  rankings, dense ids, null-safe joins, profiles, histograms).
* ``lectern.plans`` - the domain logic: timetable cleaning and KPIs, room
  occupancy, the retail star schema and the statistical models.
* ``lectern.sources`` - table readers, CSV and workbook ingest, JDBC and
  file sinks.
* ``lectern.streaming`` - incremental and streaming loads.
* ``lectern.jobs`` - ready-to-run jobs taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
