"""clicklens: log and clickstream analytics on Spark DataFrames.

The package is organised by layer:

* ``functions``  column expressions (splitting, lenient parsing, time buckets)
* ``operators``  DataFrame -> DataFrame building blocks (filters, joins,
  aggregates, rankings, layout, lateness, sessions)
* ``sources``    readers: tables, delimited text, JSON lines, message topics
* ``sinks``      writers: text folders, catalog tables, JDBC, message topics
* ``streaming``  Structured Streaming helpers: file replay, windowed counts,
  per-batch ranking, keyed state, exactly-once delivery
* ``plans``      the end-to-end jobs built from the layers above
"""

__version__ = "0.1.0"
