"""carpulse: vehicle telemetry analytics on Apache Spark.

The library turns raw sensor messages from a message topic into enriched
readings, alerts and running alert summaries.  Every transform is a plain
``DataFrame -> DataFrame`` function, so the same code serves batch backfills
over captured topics and Structured Streaming jobs over live ones.

Layout:

* ``carpulse.schemas``     fixed message and table schemas
* ``carpulse.session``     session settings, object-store and broker access, scratch space
* ``carpulse.functions``   column expressions (expected gear, alert rules, time parsing, ids)
* ``carpulse.sources``     tables, topic transports and JSON message coding
* ``carpulse.operators``   dimensions, enrichment joins, alert filters, summaries, audits
* ``carpulse.plans``       ready-made batch queries over a data root
* ``carpulse.streaming``   long-running jobs and replays of captured topics through them
"""

__version__ = "0.1.0"
