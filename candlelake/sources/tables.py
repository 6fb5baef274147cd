"""Read and write the stored tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlelake import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table at ``path`` with ``schema``; codes stay text."""
    return spark.read.schema(schema).parquet(path)


def write_new(df: DataFrame, path: str) -> str:
    """Write ``df`` to a location that must not exist yet and return it.

    Stored tables are never overwritten in place: a job writes the new version
    next to the old one and readers switch to it.
    """
    df.write.mode("errorifexists").parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, column: str) -> str:
    """Write ``df`` to a new location, one folder per value of ``column``."""
    df.write.mode("errorifexists").partitionBy(column).parquet(path)
    return path


def table_exists(spark: SparkSession, path: str, schema) -> bool:
    """Whether a Parquet table is present at ``path``."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.schema(schema).parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def ensure_table(spark: SparkSession, path: str, schema) -> bool:
    """Create an empty table at ``path`` when absent; never touch an existing one.

    Returns whether the table was present before the call.
    """
    existed = table_exists(spark, path, schema)
    if not existed:
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return existed
