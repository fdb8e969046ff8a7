"""The retail load and the jobs and reports built on it.

Every job function takes ``(spark, folder)`` where the folder holds the source
tables as ``<table>.parquet`` and returns a DataFrame; jobs that write tables
put them in a fresh folder under the session's shared checkpoint folder.
"""
