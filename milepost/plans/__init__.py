"""Batch analyses and jobs, grouped by subject.

Each module has two kinds of function. Those that take DataFrames or paths implement the
parameterized logic. Those that take `(spark, data_dir)` are the named queries: they apply that
logic to the tables in a data directory with the default settings.
"""
