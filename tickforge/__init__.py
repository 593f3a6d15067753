"""tickforge: equity tick data to bars, volume-surge and order-cancellation factors on Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from native Spark
expressions, so whole pipelines stay lazy from the Parquet scan to the sink and
Catalyst plans them end to end.
"""

__version__ = "0.1.0"
