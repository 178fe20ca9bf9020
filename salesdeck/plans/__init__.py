"""Jobs that take a folder of exports and return one result table.

Every function here has the signature ``(spark, folder) -> DataFrame``: it reads the
exports it needs from ``folder`` (one Parquet table per export), runs the layer
transformations and returns the result lazily unless it must write files.
"""
