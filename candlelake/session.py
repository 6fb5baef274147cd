"""Session helpers: where jobs write, and a session for local use."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables below it, so every executor can read them back.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/candlelake/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that run within delete their shuffle files when they end.

    Spark otherwise keeps these until it happens to collect garbage, so a job of many steps could fill the disks.
    Meant for results that are written, as nothing reads their shuffles again.
    """
    with _set(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true", "false"):
        yield


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Reads that begin within list their folders in a few tasks per core.

    By default Spark starts a task for every folder, so starting tasks takes longer than listing when each file has its own.
    """
    tasks = str(4 * spark.sparkContext.defaultParallelism)
    with _set(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", tasks, "10000"):
        yield


@contextmanager
def _set(spark: SparkSession, setting: str, value: str, default: str) -> Iterator[None]:
    """``setting`` has ``value`` within, and afterwards what it had before."""
    before = spark.conf.get(setting, default)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder and read back, for results that several steps use.

    Spark knows the size of what it reads, so small tables are broadcast and large ones are not.
    """
    path = new_run_dir(df.sparkSession, job)
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "candlelake") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
