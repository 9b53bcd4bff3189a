"""cardwise: card-transaction risk analytics on Spark.

Batch preparation, profiling, feature derivation, model fitting and
calibration, decision policies, ranking/calibration metrics, monitoring and
stream scoring, all expressed with Spark DataFrames, Spark ML and Structured
Streaming.
"""

__version__ = "0.1.0"
