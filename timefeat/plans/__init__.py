"""Feature views, derived views and feature services, as DataFrame jobs.

Every module offers two layers: view functions from DataFrames to a feature
DataFrame (usable on any source, including test tables), and ``*_job``
functions taking ``(spark, tables_folder)`` that read the named Parquet
tables of a folder and run the view over all of it.
"""
