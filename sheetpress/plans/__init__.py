"""Predefined jobs that run against a data directory (see ``sheetpress.sources.tables``).

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write files or tables also
take ``work_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Rerunning a job
in the same directory appends to its ledgers and writes a new dated snapshot of its other tables.
"""
