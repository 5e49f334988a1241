"""reelscope: rating-log analytics on Spark.

Splits a user-item rating log by time, fits and evaluates matrix
factorisation models, segments users by their learned factors and profiles
what each segment likes.  Every operator takes and returns DataFrames; the
caller owns the SparkSession.
"""

__version__ = "0.3.0"
