"""tidewater: clickstream, access-log, sensor, order-stream and telecom-residence
analytics written as plain PySpark DataFrame, Spark SQL and Structured Streaming jobs.

Sub-packages:

* ``sources``   -- typed readers for raw feeds (delimited records, day files, JDBC, streams)
* ``sinks``     -- delimited export, sharded and dated table writes, JDBC, outbound messages
* ``functions`` -- column expressions: log parsing, JSON decoding, geodesy, collections
* ``operators`` -- reusable DataFrame -> DataFrame operators (sliding windows, top-N,
  distributed running aggregates, range and as-of joins, spatial joins)
* ``plans``     -- the jobs themselves, one function per job taking ``(spark, data_dir)``
* ``streaming`` -- streaming forms of the jobs with checkpointed, exactly-once sinks
"""

__version__ = "0.1.0"
