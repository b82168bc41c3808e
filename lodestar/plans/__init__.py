"""Jobs of the warehouse, each composed from operators over the stored tables.

Functions named after a job take ``(spark, source_dir)`` and return a
DataFrame; the functions they call take and return DataFrames.
"""
