"""Idempotent batch jobs that build and maintain persistent tables.

Each class manages a table in a directory. The accompanying ``(spark, data_dir)`` function loads
the standard tables into ``folder``, which defaults to a new directory on shared storage.
"""
