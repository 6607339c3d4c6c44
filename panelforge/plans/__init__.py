"""Composed jobs and the named queries over the panel tables.

Every query function takes ``(spark, root)``, where ``root`` holds the panel
tables as ``<root>/<table>.parquet``, and returns a lazy DataFrame.
"""
