"""Job entry points. Each takes a SparkSession and a fleet data directory and returns a DataFrame.

Jobs that write data also take a destination directory. If it is omitted, they use a new directory
under ``spark.checkpoint.dir``, resulting in a dry run that leaves production state untouched.
"""
