"""qadump: load question-and-answer community XML dumps into typed, checked,
site-partitioned tables with Spark.

The package is organised by role:

* ``functions`` - column expressions (XML line parsing, value conversion).
* ``sources``   - readers for landed dump lines, archives, catalog storage.
* ``operators`` - DataFrame -> DataFrame steps (typing, keys, joins, checks).
* ``plans``     - end-to-end jobs over a landing folder, and their sinks.
* ``streaming`` - incremental ingestion with Structured Streaming.
"""

__all__ = ["schema"]
