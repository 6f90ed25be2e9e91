"""faultline: log aggregation and failure triage on Spark.

The library reduces a flood of application error logs to short alerts:

* ``sources``   read Kafka-shaped log feeds (as tables or streams), decode JSON
                log objects, and read and write the summary store, archives,
                line stores and the alert outbox.
* ``functions`` column expressions: display / analysis text, tokenising,
                broker-time batching and event-time parsing.
* ``operators`` DataFrame -> DataFrame building blocks: signature summaries,
                frequent / rare split, TF-IDF features, nearest-centre scoring,
                k-means, representatives, outliers, alert digests, reports.
* ``plans``     whole jobs over a folder of tables (one function per report or
                job, each taking ``(spark, tables_dir)``).
* ``streaming`` Structured Streaming versions of the aggregate and monitor jobs.
"""

__version__ = "0.1.0"
