"""lexigraph: text search, entity counting, friend recommendation and spam
classification as Spark DataFrame jobs.

Layout:

* ``functions`` -- column expressions: tokenizers, entity extraction, hashing,
  ranking helpers.
* ``sources``   -- readers for the raw inputs (Parquet tables and text files).
* ``operators`` -- DataFrame-to-DataFrame building blocks, one module per
  pipeline.
* ``plans``     -- end-to-end jobs ``job(spark, base_dir) -> DataFrame`` that
  read the input tables, run the operators and write their result tables.
* ``streaming`` -- Structured Streaming versions of the jobs that maintain
  results over arriving data.
"""

__version__ = "0.1.0"
