"""quire: turn archives of PDFs into searchable Parquet tables with Spark.

The package is organised by the kind of work each module does:

* ``quire.sources``    reading archive listings, archive members and error logs;
* ``quire.functions``  column-level helpers (text clean-up, metadata JSON, analysis);
* ``quire.operators``  DataFrame-to-DataFrame operators (index, matching, ranking, reports);
* ``quire.plans``      multi-step jobs (ingest, retry, search);
* ``quire.streaming``  incremental forms of ingest and search;
* ``quire.jobs``       one ``(spark, data_dir)`` entry point per job over a folder of tables.
"""

__all__ = ["session"]
