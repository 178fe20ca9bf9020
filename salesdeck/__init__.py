"""salesdeck: cleaning, layering and reporting jobs for multi-channel shop orders on Spark.

Every job is a pure ``DataFrame -> DataFrame`` transformation built from Spark's own
column expressions, joins, aggregations and windows. Readers and writers live in
``salesdeck.sources``; the jobs that take a folder of exports and return one report
live in ``salesdeck.plans``; incremental versions live in ``salesdeck.streaming``.
"""

__all__ = ["schemas"]
