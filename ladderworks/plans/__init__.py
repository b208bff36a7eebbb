"""Jobs and reports, organized by subject.

Each can be run as ``job(spark, data_dir)`` on a directory of feeds and tables, and returns a DataFrame.
Jobs that write output take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Each module lists its job entry points first, followed by the transformations, which take and return DataFrames and
are therefore independent of the data source.

The ``.sql`` file named after a job holds the equivalent DuckDB query, and the tests compare the two results.
"""
