"""Loading of stored tables and table-derived parameter defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.sources.tables import read_table


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored table of ``base_dir`` with its declared schema."""
    return read_table(spark, base_dir, name)


def newest_bar_date(bars: DataFrame) -> dt.date | None:
    """The greatest bar date: the default reference date of trailing ranges."""
    return bars.agg(F.max("date")).first()[0]


def newest_landing(deliveries: DataFrame) -> dt.datetime | None:
    """When the last feed file landed: the default load timestamp.

    A load runs after its files have landed, so this gives repeatable
    creation times for the rows a load inserts.
    """
    return deliveries.agg(F.max("landed_at")).first()[0]
