"""Business tables and reports, each a function of input DataFrames.

Every module also offers ``<name>_job(spark, base)`` which reads the input
tables from the folder ``base`` and returns the result, and a ``.sql`` file
beside it that states the same result in DuckDB SQL for testing.
"""
