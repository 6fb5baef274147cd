"""Scans of landed vendor files, always with the declared feed schema."""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from candlelake.schemas import FEED_ROWS
from candlelake.session import few_listing_tasks

FORMATS = ("parquet", "csv", "json")


def read_landed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed feed files at ``path`` as text columns; codes keep leading zeros."""
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, got {fmt!r}")
    reader = spark.read.schema(FEED_ROWS)
    if fmt == "csv":
        return reader.option("header", "true").option("mode", "PERMISSIVE").csv(path)
    if fmt == "json":
        return reader.json(path)
    return reader.parquet(path)


def _csv_by_name(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with header lines, their columns found by name in each file.

    Spark takes CSV columns by position, so files are read in groups of equal
    header lines. The driver holds one header line and path per file, as it does the list of files.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(path)
    lines = lines.select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("n"))
    first = lines.groupBy("file").agg(F.min_by("value", "n").alias("line"))
    headers = first.groupBy(F.regexp_replace("line", "^\ufeff|\r$", "").alias("header"))
    found = spark.createDataFrame([], FEED_ROWS)
    for header, files in headers.agg(F.collect_list("file")).collect():
        names = next(csv.reader([header]), [])
        # Columns that are not of the feed are read under their position and dropped.
        places = [name if name in FEED_ROWS.names and name not in names[:k] else f"_{k}" for k, name in enumerate(names)]
        reader = spark.read.schema(", ".join(f"`{name}` string" for name in places)).option("header", "true")
        reader = reader.option("multiLine", "true").option("escape", '"').option("recursiveFileLookup", "true")
        rows = reader.csv(files)
        found = found.unionByName(rows.select(*[_typed(f, f.name in places) for f in FEED_ROWS]))
    return found


def _typed(field: StructField, present: bool) -> Column:
    return (F.col(field.name) if present else F.lit(None)).cast(field.dataType).alias(field.name)


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """All vendor files below ``path``: ``*.csv`` with a header line and ``*.json`` with one object per line.

    Values stay the text that landed, line breaks and leading zeros included.
    Columns are found by name in any order; missing ones are NULL and others are ignored. Files without rows add nothing.
    """
    with few_listing_tasks(spark):
        json = spark.read.schema(FEED_ROWS).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").json(path)
        return _csv_by_name(spark, path).unionByName(json)
