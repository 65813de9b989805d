"""eventmart: a Spark-native pipeline for web-shop click events.

The package turns a stream of click events into analysis-ready tables:

* ``sources``    reading the event tables, the framed topic records and the landed lake;
* ``functions``  column helpers shared by batch and streaming code (event time, money, dates);
* ``operators``  DataFrame-to-DataFrame building blocks: routing, staging, history, facts,
                 funnels, session analytics and data-quality checks;
* ``plans``      ready-to-run jobs taking ``(spark, root)`` where ``root`` holds the tables;
* ``streaming``  Structured Streaming ingest and live tables.

Every operator is plain DataFrame code, so Catalyst plans the scans, shuffles and joins.
"""

__version__ = "0.1.0"
