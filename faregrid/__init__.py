"""faregrid: taxi trip-record pipelines as Spark jobs.

``functions`` holds column expressions, ``sources`` readers and table storage,
``operators`` write strategies, deduplication, lookups, history and quality checks,
``plans`` the jobs built from them, and ``streaming`` continuous file ingestion.
"""
