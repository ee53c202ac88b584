"""streamtable: stream-and-table analytics on Spark.

A keyed log can be read two ways: as immutable events, or as a table in which
the last value per key wins.  This package holds plain functions from
DataFrames to DataFrames that work with both readings on Spark SQL and
Structured Streaming:

* ``sources``   read topic dumps (the Kafka envelope), archives and text, and
                write topics, Avro, JSON files and search-index bulk files;
* ``functions`` column expressions: JSON field access, text statistics,
                English time parsing;
* ``operators`` decoding with quarantine, latest-value tables, as-of,
                interval and table-table joins, tumbling counts, merges;
* ``streaming`` running queries to completion with idempotent sinks and the
                keyed-state operators Spark does not ship;
* ``plans``     the end-to-end jobs (page views, orders, warehouses,
                messages, tweets, text) built from the pieces above.
"""

__version__ = "0.1.0"
