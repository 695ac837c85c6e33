"""End-to-end jobs. Each ``*_job(spark, folder, ...)`` reads its input tables
from ``folder``, runs, writes what the job writes and returns its result as
a DataFrame; the transformations they use take and return DataFrames."""
