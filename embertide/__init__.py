"""embertide: Spark-native loading and analytics for emergency-call logs,
retail invoice workbooks and catalogued measurement datasets.

Every transform takes and returns a ``DataFrame``; every ``run_*`` job takes a
``SparkSession`` and the folder that holds the input tables as Parquet files.
"""

__version__ = "0.1.0"
