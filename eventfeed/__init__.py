"""Click and apply behaviour feed from app request logs and database change records, on Spark.

* :mod:`eventfeed.functions` — column expressions (parameter grammar, lenient times, routing, JSON fields)
* :mod:`eventfeed.operators` — DataFrame-to-DataFrame operators shared by batch and streaming jobs
* :mod:`eventfeed.sources` — readers and writers for the archive, landed files, positions, TSV and Kafka
* :mod:`eventfeed.plans` — table-level jobs taking ``(spark, tables_dir)``
* :mod:`eventfeed.streaming` — checkpointed Structured Streaming jobs
"""
