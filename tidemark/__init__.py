"""tidemark: time-series analytics over panels of many series, on Spark.

Every operator takes and returns Spark DataFrames. Work is distributed over
series, systems of series, candidate models and forecast origins; nothing
is collected to the driver.
"""

__version__ = "0.1.0"
