"""strata: a Spark-native toolkit that turns landed source files into a queryable star schema.

Layers:

* ``strata.sources``   -- incremental file ingestion (bronze), schema tracking, rescue of
  mistyped values, and catalog/table helpers (register, publish, list).
* ``strata.functions`` -- column expressions (date parsing, email domain, names) and
  catalog functions (the SQL discount function, the Python upper-case function).
* ``strata.operators`` -- schema-generic DataFrame -> DataFrame operators: projections,
  filters, expectations, lookups, deduplication, rankings, surrogate keys, keyed upserts,
  type 1 and type 2 dimensions.
* ``strata.streaming`` -- Structured Streaming runners: run-until-caught-up, per-batch
  upserts, change-log driven type 2 history, incremental aggregates.
* ``strata.plans``     -- the bronze, silver and gold jobs and the whole-warehouse run.
* ``strata.queries``   -- named read-only reports and job entry points over the raw tables.
"""

__version__ = "0.1.0"
