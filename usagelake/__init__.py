"""usagelake: telecom usage analytics on Spark.

The package audits and parses raw call-detail landing files, cleans usage
records, loads a subscriber dimension and a day-partitioned usage fact, ranks
heavy subscribers, sums skewed keys with salting, runs a gated ETL over
extract batches, and labels a JSON usage-message stream.  Everything is
expressed with DataFrame, Spark SQL and Structured Streaming operations so
that Catalyst plans it and the work spreads over the cluster.

Layout:

* ``functions``  column expressions (cleaning predicates, strict time parsing,
  exact sums, unit conversion, list transforms, JSON codec).
* ``operators``  ``DataFrame -> DataFrame`` building blocks.
* ``sources``    table, CSV, text, JDBC and Kafka readers and writers.
* ``plans``      end-to-end jobs and reports that take ``(spark, data_dir)``.
* ``streaming``  Structured Streaming jobs over the usage-message topic.
"""

__version__ = "0.1.0"
