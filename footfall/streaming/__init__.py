"""Structured Streaming jobs.

Each ``start_*`` function takes an input stream and a directory for its checkpoint and output, and
returns a ``RunningJob``. Restarting with the same directory resumes from the checkpoint. The
``(spark, data_dir)`` functions process all available data in a standard table and return the
result. Unless ``folder`` is given, they start from scratch in a new directory on shared storage.
"""
