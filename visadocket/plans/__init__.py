"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries select the input tables and default settings, and delegate processing to the other packages.
Those that write output take an ``output_dir``, which defaults to a new directory under the
cluster's ``spark.checkpoint.dir``. The files in ``sql/`` contain the equivalent DuckDB queries.
"""
