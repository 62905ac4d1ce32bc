"""tallyclean: profile, validate, repair and aggregate dirty count tables with Spark.

The library turns raw per-town vote returns (every cell arrives as text) into
reliable grouped reports.  It is organised as plain functions from DataFrame to
DataFrame so that Catalyst sees one declarative plan end to end:

* ``functions`` – column expressions (trimming, integer parsing, CSV fields).
* ``sources``   – readers and writers (tables, raw lines, registry, report files).
* ``operators`` – rules, joins, aggregations, profiling, recovery, routing.
* ``plans``     – the end-to-end reports and one job per named query.
* ``streaming`` – message decoding and the Structured Streaming consumer.
"""

__version__ = "0.1.0"
