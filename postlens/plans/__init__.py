"""End-to-end jobs. Each takes a Spark session and the input table folder and returns a DataFrame.

Jobs that write tables also take ``output``, the destination folder. If it is omitted, they write to a new
folder under ``spark.checkpoint.dir`` and log its path.
"""
