"""Analytics pipelines, grouped by domain.

There are three kinds of function. Transformations take and return DataFrames. Jobs take input and
output locations; those named `start_*` are streaming jobs. Queries take `(spark, data_dir)`, run a
transformation or job on the tables in that directory and return the result.
"""
