"""hitpath: web-server access-log analytics on Spark DataFrames.

The library turns raw access-log lines into typed requests, filters out
crawler and unwanted traffic, generalises URLs into templates, reports on
traffic, splits each client's requests into visits, builds per-client
behaviour vectors, scales them and groups similar clients with k-means.

Layout:

- ``functions``  column expressions (log grammar, time, URL template, ...)
- ``sources``    readers and writers for the text and Parquet layouts
- ``operators``  DataFrame -> DataFrame building blocks
- ``plans``      jobs over a folder of tables, taking ``(spark, tables_dir)``
- ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
