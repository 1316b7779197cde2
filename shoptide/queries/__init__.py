"""All analyses, exposed as functions of ``(spark, data_dir)`` over a directory of stored feeds.

A query that wraps a job runs it on the full feed, writes to a new directory under
``spark.checkpoint.dir``, and returns the output. The ``.sql`` file next to a query is its reference
implementation in plain DuckDB SQL, and the tests check that the results match.
"""
