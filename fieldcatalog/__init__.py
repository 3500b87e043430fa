"""fieldcatalog: ingest, clean, store and search data dictionaries on Spark.

Subpackages:

- ``functions``: column expressions (email check, type suffix, ASCII fold,
  keyword-group patterns, mixed-format dates).
- ``operators``: DataFrame-to-DataFrame operators (keyword search and catalog
  order, export repair, change-feed merge, graph and text analytics).
- ``sources``: readers and writers (tables, exported text lines, stored
  partitioned catalog, delimited text).
- ``plans``: the runnable jobs, each a function of (session, data folder).
- ``streaming``: Structured Streaming versions of the feed and request jobs.
"""

__version__ = "0.1.0"
