"""End-to-end jobs over a folder of Parquet tables. Each takes ``(spark, data_dir)`` and returns its result.

Configurable jobs also take ``settings``. Output tables are written under ``settings.output_dir``, or under
``spark.checkpoint.dir`` if that is not set. Each run gets a new subfolder, whose path is logged. Only the
CSV files, the two merged tables and the backfilled alerts are updated incrementally across runs, in ``output_dir``.
The README describes the input tables.

If a job's result can be expressed in SQL, ``sql/`` contains the equivalent query under the job's name.
"""
