"""Market-data and trading-account analytics on Spark.

Subpackages: ``sources`` (table schemas, readers, exports, the history store,
history-database import), ``functions`` (Column expressions), ``operators``
(DataFrame-to-DataFrame operators), ``plans`` (ready jobs of
``(spark, base_dir)``) and ``streaming`` (continuous ingest and clock state).
"""
