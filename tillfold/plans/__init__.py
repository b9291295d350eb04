"""Predefined queries and jobs over a data directory.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame; ``sources.tables`` lists
the input tables. Plans that write output also take an ``output_dir``. It defaults to a new directory
under ``spark.checkpoint.dir``, so set it explicitly to resume a job or overwrite its earlier output.
"""
