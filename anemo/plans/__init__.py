"""Named jobs: each takes a SparkSession and the folder holding the tables.

Tables are Parquet files named ``<table>.parquet`` in that folder.  Jobs that
write (bronze tables, quarantine, compaction) put their outputs in a fresh
folder under ``spark.checkpoint.dir`` and return what they wrote, read back.
"""
