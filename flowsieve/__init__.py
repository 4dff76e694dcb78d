"""flowsieve: Spark jobs that audit, clean and model labelled network-flow tables.

The package is organised by role:

* ``functions`` - column expressions shared by every job (finite checks, label
  cleaning, file-name parsing, the flow column catalogue).
* ``sources`` - reading the flow store and its companion tables, writing reports.
* ``operators`` - DataFrame-to-DataFrame building blocks (audits, metrics,
  forests, folds, experiment analytics).
* ``plans`` - end-to-end jobs that take ``(spark, table_root)`` and return the
  result DataFrame of one report.
* ``streaming`` - Structured Streaming versions of the ingest and monitoring jobs.
"""

__version__ = "0.1.0"
