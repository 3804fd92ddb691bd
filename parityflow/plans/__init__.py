"""End-to-end jobs. Each takes (spark, data_dir) and returns its result DataFrame.

``data_dir`` is a folder holding one ``<table>.parquet`` per input table. Jobs
that must also write (targets, history, audit rows, reports) write under the
session's shared ``spark.checkpoint.dir`` folder and return what they wrote.
"""
