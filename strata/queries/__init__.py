"""Named queries over the raw landed tables of an online shop.

Every query is a function ``(spark, data_dir) -> DataFrame``.  ``data_dir`` is the folder
holding the landed tables ``raw_orders``, ``raw_customers``, ``raw_products`` and
``raw_regions`` (one Parquet file or folder each).  Queries that run jobs write their tables
under a fresh folder below the session's ``spark.checkpoint.dir`` and register them in the
session catalog (databases ``bronze``, ``silver`` and ``gold``).
"""
