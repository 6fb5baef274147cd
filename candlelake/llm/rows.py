"""Remove single rows from a corpus, even where ids repeat or are missing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_rows(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``choose`` returns, with all their columns.

    ``choose`` gets ``doc_id`` and ``text``, where ``doc_id`` is a 64-bit key of a row's id and text together, and
    returns rows with such keys. Rows that agree in id and text share a fate.
    """
    key = F.xxhash64(F.col("doc_id").cast("long"), F.lit("/"), F.col("text").cast("string"))
    dropped = choose(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("_dropped_key"))
    return docs.join(dropped, key == F.col("_dropped_key"), "left_anti")
