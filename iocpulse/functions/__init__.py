"""Column expressions shared by batch and streaming jobs.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it stays inside whole-stage code generation and works the same
on batch and streaming DataFrames.
"""
