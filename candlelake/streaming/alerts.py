"""Alerts for listed instruments that stop arriving in the landing feed.

Each batch keeps one row for every listed code, with its last arrival and how far the watch has come, and adds the
silences that it found: those that became too long while the code is still missing, and those that ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlelake import schemas
from candlelake.sources.tables import read_parquet, table_path, write_new
from candlelake.streaming.feed_stream import landed_stream
from candlelake.streaming.state import BatchLog

_WATCH = "code string, last_seen timestamp_ntz, started timestamp_ntz, watched_until timestamp_ntz"
_SILENCES = "code string, silent_since timestamp_ntz, resumed_at timestamp_ntz"


def _one_row_each(silences: DataFrame) -> DataFrame:
    """An alert and the end of its silence come in different batches; together they are one row."""
    return silences.groupBy("code", "silent_since").agg(F.max("resumed_at").alias("resumed_at"))


def overdue_handler(spark: SparkSession, base_dir: str, state_dir: str, max_age_days: int = 7, fan_out: int = 16):
    """The ``foreachBatch`` function of the watch. Calling it again for the same batch gives the same alerts."""
    deliveries = read_parquet(spark, table_path(base_dir, "deliveries"), schemas.DELIVERIES).select("delivery_id", "landed_at")
    listed = read_parquet(spark, table_path(base_dir, "watchlist"), schemas.WATCHLIST).select("code").distinct()
    log = BatchLog(spark, state_dir, fan_out)
    limit = F.make_dt_interval(F.lit(max_age_days))

    def apply(batch: DataFrame, batch_id: int) -> None:
        attempt, before = log.new_attempt(), log.latest_before(batch_id)
        landed = batch.select("delivery_id", "code").distinct().join(deliveries, "delivery_id").select("code", "landed_at")
        landed = spark.read.parquet(write_new(landed, log.result_path("arrivals", batch_id, attempt)))
        first, last = landed.agg(F.min("landed_at"), F.max("landed_at")).first()
        if before is None:
            seen = listed.withColumns({"last_seen": F.lit(first), "started": F.lit(first), "watched_until": F.lit(first)})
        else:
            watch = spark.read.schema(_WATCH).parquet(log.result_path("watch", *before))
            started, until = watch.agg(F.min("started"), F.max("watched_until")).first()
            # A code that was listed since counts from the start of the watch.
            seen = listed.join(watch, "code", "left").select(
                "code", F.coalesce("last_seen", F.lit(started)).alias("last_seen"), F.lit(started).alias("started"), F.lit(until).alias("watched_until")
            )
            last = max(x for x in (last, until) if x is not None) if last or until else None
        seen = seen.select("code", *[F.col(c).cast("timestamp_ntz").alias(c) for c in ("last_seen", "started", "watched_until")])
        now = F.lit(last).cast("timestamp_ntz")

        arrivals = landed.join(listed, "code", "left_semi").select("code", F.col("landed_at").alias("at"))
        moments = arrivals.unionByName(seen.select("code", F.col("last_seen").alias("at"))).distinct()
        gaps = moments.withColumn("resumed_at", F.lead("at").over(Window.partitionBy("code").orderBy("at")))
        ended = gaps.where(F.col("resumed_at") > F.col("at") + limit).select("code", F.col("at").alias("silent_since"), "resumed_at")
        newest = arrivals.groupBy("code").agg(F.max("at").alias("at"))
        watch = seen.join(newest, "code", "left").select("code", F.greatest("last_seen", "at").alias("last_seen"), "started", "watched_until")
        due = F.col("last_seen") + limit
        raised = watch.where((now > due) & ~F.coalesce(F.col("watched_until") > due, F.lit(False)))
        raised = raised.select("code", F.col("last_seen").alias("silent_since"), F.lit(None).cast("timestamp_ntz").alias("resumed_at"))
        write_new(raised.unionByName(ended), log.result_path("silences", batch_id, attempt))
        write_new(watch.withColumn("watched_until", now), log.result_path("watch", batch_id, attempt))
        log.record(batch_id, attempt, {"silences": (_SILENCES, _one_row_each)})

    return apply


def start_overdue_watch(
    spark: SparkSession,
    landing_dir: str,
    base_dir: str,
    state_dir: str,
    max_age_days: int = 7,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Watch landed files and raise an alert when a listed code has not come for over ``max_age_days`` days.

    Time is that of the landings (``landed_at``), so files must come in that order. An alert is raised by the first batch with a landing after
    it is due, whatever that file holds. Alerts, the watch's state and the checkpoint live in ``state_dir``.
    """
    apply = overdue_handler(spark, base_dir, state_dir, max_age_days)
    writer = landed_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(apply)
    writer = writer.option("checkpointLocation", f"{state_dir}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def overdue_alerts(spark: SparkSession, state_dir: str, max_age_days: int = 7, fan_out: int = 16) -> DataFrame:
    """All alerts so far: ``code``, ``silent_since``, ``alert_at`` and ``resumed_at`` (NULL while the code is missing)."""
    silences = BatchLog(spark, state_dir, fan_out).results("silences", _SILENCES)
    silences = spark.createDataFrame([], _SILENCES) if silences is None else _one_row_each(silences)
    alert_at = F.col("silent_since") + F.make_dt_interval(F.lit(max_age_days))
    return silences.select("code", "silent_since", alert_at.alias("alert_at"), "resumed_at")
