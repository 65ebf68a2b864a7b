"""tripyard: a Spark-native batch lakehouse for taxi-trip data.

The package lands day-partitioned trip files, builds a star schema (a trip
fact table with time, location, payment and rate-code dimensions), publishes
tables through the Spark catalog, moves tables between JDBC databases and CSV,
and answers analytical and data-quality queries over the result.

Subpackages:

* ``functions``  - column expressions (minute keys, date shifts, code labels)
* ``sources``    - readers (day folders, CSV, catalog tables, JDBC, listings)
* ``sinks``      - table lifecycle and writers (namespaces, append, overwrite,
                   replace-by-day, CSV, JDBC)
* ``operators``  - reusable distributed building blocks (bounded lookups,
                   top-k with ties, PageRank)
* ``plans``      - the named jobs and queries, each a function of
                   ``(spark, tables_dir, ...)`` returning a DataFrame
* ``streaming``  - Structured Streaming jobs over arriving files
"""

__version__ = "0.1.0"
