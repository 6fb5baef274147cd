"""candlelake: daily market-data analytics on Spark.

Loads open/high/low/close/volume feeds in batch or as a stream, validates and
upserts them into instrument and price tables, and computes quote boards,
price histories, moving averages, reports, exports and analytics for any
number of instruments with DataFrame and Structured Streaming operations.
"""

__version__ = "0.1.0"
