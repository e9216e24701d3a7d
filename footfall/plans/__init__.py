"""Batch reports.

Each report consists of a DataFrame transformation and a ``(spark, data_dir)`` entry point that runs
it on the standard tables. Exact reports also have an equivalent query in a ``*_SQL`` constant.
"""
