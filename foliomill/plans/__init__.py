"""Jobs and reports. Each takes a SparkSession and an input directory, and returns a DataFrame.

Reports do not persist a table. Jobs take output directories as additional arguments; any that is
omitted defaults to a new directory under ``spark.checkpoint.dir``. The accompanying ``.sql`` files
define the same results in plain SQL (see ``foliomill.definitions``).
"""
