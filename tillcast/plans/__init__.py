"""Jobs: functions that take a Spark session and an input directory, read tables, apply operators and return a DataFrame.

Jobs that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a job's result can be expressed in plain SQL, the matching ``_sql`` module
provides a DuckDB reference query, and the tests compare the two.
"""
