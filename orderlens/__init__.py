"""orderlens: Spark-native analytics for an online shop's order and payment feeds.

The package reads the shop's order feed (``pedidos``) and the payment provider's
attempt feed (``pagamentos``), cleans and reconciles them, and answers questions
such as "which orders of a year had a payment declined although the fraud check
found it legitimate?".  Everything is expressed with the DataFrame API so that
Catalyst plans it and the same code runs on a laptop or a large cluster.

Layout:

* ``functions``  -- Column expressions (predicates, time parsing, pricing).
* ``sources``    -- feed schemas, file readers, raw-line parsers, Parquet sink.
* ``operators``  -- DataFrame -> DataFrame building blocks (filters, joins,
  version resolution, skew-safe ordered scans, profiles).
* ``plans``      -- compositions that answer one business question each.
* ``streaming``  -- incremental and Structured Streaming jobs over arriving files.
* ``jobs``       -- one entry point per question, taking ``(spark, folder)``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
