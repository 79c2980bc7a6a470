"""featherlake: a feature store built on Spark DataFrames.

Raw extracts become date-partitioned feature histories (the offline store); histories
answer point-in-time lookups and build training sets; daily values are synced into a
current-value table (the online store) that can be exported to a key-value service; and
the catalog, lineage and audit logs are ordinary Spark tables.

Sub-packages:

* ``functions``  column expressions (value text, key encoding, time parsing, SQL text).
* ``sources``    table schemas, readers and writers: offline store, generations, key-value sink.
* ``operators``  DataFrame-to-DataFrame building blocks (newest row, as-of join, upsert, ...).
* ``plans``      end-to-end jobs: materialization, retrieval, sync, catalog upkeep, monitoring.
* ``streaming``  Structured Streaming versions of sync, materialization and log counts.
* ``jobs``       one callable per job that reads its input tables from a folder.
"""

__version__ = "0.1.0"
