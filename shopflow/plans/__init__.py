"""Jobs: each turns source tables into one result DataFrame.

Functions named after a job take ``(spark, data_dir)`` and read the named Parquet
tables in ``data_dir``; the building blocks they use take DataFrames.
"""
