"""Structured Streaming jobs over feeds of Parquet files.

Every job stores its checkpoint under its output path, so a restart resumes without losing or
duplicating rows. By default a job processes the available files, stops and returns its table; see
``feeds.Pace`` to keep it running. As in ``plans``, functions taking ``(spark, data_dir)`` run a job once.

By default no job sets a watermark, so late rows are never dropped and duplicates are never counted twice.
This costs one state key per distinct row, which RocksDB stores on disk and ``Pace.memory`` can bound.
"""
