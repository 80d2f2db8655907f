"""Job entry points. Each takes a SparkSession and a data directory and returns its main DataFrame.

Jobs that write reports or models take an ``output_dir``, and jobs that need the cohort matrix take
a ``cache_dir``. Both default to the application's directory under ``spark.checkpoint.dir``.
"""
