"""Batch pipelines over the customer tables. Each module defines two kinds of functions:

* *jobs* take input paths and an ``output_path``, write their tables under it and return the main one;
* *queries* take ``(spark, data_dir)``, where ``data_dir`` holds one Parquet table per name, and return a DataFrame.
  A query backed by a job writes the job's output to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules provide DuckDB reference SQL for queries with exactly defined results. The tests
validate the queries against that SQL.
"""
