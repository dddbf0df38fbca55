"""lakeledger: consolidate multi-currency point-of-sale feeds into a US-dollar fact table on Spark.

Layers:

* ``sources``    – reading feed lines, rate seeds, Silver files, landing tables; writing outputs.
* ``functions``  – column expressions (field splitting, number and date grammars, KPI labels).
* ``operators``  – DataFrame-to-DataFrame steps: validation, Silver build, Gold build, checks.
* ``plans``      – end-to-end jobs (daily consolidation, incremental merge) and reports on the fact.
* ``streaming``  – Structured Streaming versions of quarantine, Silver and hourly counts.
* ``jobs``       – one function per named query, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
