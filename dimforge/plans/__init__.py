"""Named jobs over the project's tables.

Each job is a function ``(spark, root, ...)`` where ``root`` is the folder
holding the input tables (one Parquet file per table).  Jobs that keep state
write it to a workspace in the shared folder named by ``spark.checkpoint.dir``
and return the stored result read back.
"""
