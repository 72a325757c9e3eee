"""tessera: Spark-native analytics for sketch records, crawled link graphs and football event feeds.

Every operator is a function from DataFrames to a DataFrame built from Spark SQL built-ins, so
Catalyst can prune columns, push filters into the Parquet scan and plan the shuffles. Query plans
that read whole tables from a folder live in :mod:`tessera.plans`; streaming jobs live in
:mod:`tessera.streaming`.
"""

__version__ = "0.1.0"
