"""Entry points for every job and report. Each takes ``(spark, folder)``, where the folder holds Parquet tables.

The input folder is never modified. Jobs that write start from the input tables, write to a new folder under
``spark.checkpoint.dir`` and return their output, so these functions serve as both dry runs and usage examples.
"""
