"""storepulse: retail sales, inventory and returns analytics on Spark.

Raw stream deliveries and legacy landed files are turned into a replayable
Bronze layer, typed and deduplicated Silver tables and Gold business tables,
with batch, incremental and streaming paths that share the same column
expressions.  Everything is expressed with the DataFrame API so Catalyst can
push filters into the scans, prune columns and plan the shuffles.
"""

__version__ = "0.1.0"
