"""Compressed token-id files: whole documents as ids in ascending ``doc_id`` order.

A store is a folder of Parquet files, so any file system that Spark knows can
hold it and a lost task leaves no half-written file. Each row is a segment of
whole documents:

- ``part``, ``segment``: which task wrote it and the number within the task; in this order, ``doc_id`` ascends;
- ``before``: ids of the same part that come before the segment;
- ``doc_ids``, ``lengths``: its documents and their numbers of ids, the end id included;
- ``frame``: the ids, coded by :mod:`candlelake.llm.range_coder` in checksummed blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake.llm.range_coder import compress, decompress
from candlelake.llm.tokens import END_ID, ID_BYTES, TextEncoder, read_tokenizer

SEGMENTS = "part int, segment int, before long, doc_ids array<long>, lengths array<long>, frame binary"
_SEGMENTS_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("segment", pa.int32()),
        ("before", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("frame", pa.binary()),
    ]
)
_END = END_ID.to_bytes(ID_BYTES, "little")


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, segment_ids: int = 1 << 22) -> None:
    """Encode every whole text, close it with the end id and write the store to ``path``.

    Needs ``doc_id`` and ``text``; a NULL text is empty, rows without a
    ``doc_id`` come first. A segment takes documents until it holds
    ``segment_ids`` ids, so one longer document has a segment of its own.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(definition.value)
        distinct = encoder.tokenizer.get_vocab_size()
        part, number, before = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        held: list[bytes] = []
        size = 0

        def close() -> pa.RecordBatch:
            lengths = [len(x) // ID_BYTES for x in held]
            frame = compress(np.frombuffer(b"".join(held), dtype="<u4"), distinct)
            row = {"part": part, "segment": number, "before": before, "doc_ids": doc_ids, "lengths": lengths, "frame": frame}
            return pa.RecordBatch.from_pylist([row], schema=_SEGMENTS_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                held.append(encoder.encode(text.as_py()) + _END)
                size += len(held[-1]) // ID_BYTES
                if size >= segment_ids:
                    yield close()
                    number, before, size = number + 1, before + size, 0
                    doc_ids, held = [], []
        if held:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(segments, SEGMENTS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a store: ``doc_id``, ``start`` (ids of all documents before it) and its ``ids``."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decompress(row["frame"])
                ends = np.cumsum([0, *row["lengths"]])
                for at in range(0, len(row["doc_ids"]), 1000):
                    limits = ends[at : at + 1001]
                    lists = pa.ListArray.from_arrays(
                        pa.array(limits - limits[0], pa.int32()), pa.array(ids[limits[0] : limits[-1]].astype(np.int32))
                    )
                    starts = pa.array(limits[:-1] + row["first"] + row["before"], pa.int64())
                    columns = [pa.array(row["doc_ids"][at : at + 1000], pa.int64()), starts, lists]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "ids"])

    return _with_first(spark, path).mapInArrow(documents, "doc_id long, start long, ids array<int>")


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a store: ``doc_id``, ``start``, ``n_tokens`` and the ``ids_crc32`` of its decoded ids."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decompress(row["frame"])
                ends = np.cumsum([0, *row["lengths"]])
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends, ends[1:])]
                starts = ends[:-1] + row["first"] + row["before"]
                columns = [pa.array(c, pa.int64()) for c in (row["doc_ids"], starts, row["lengths"], sums)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return _with_first(spark, path).mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _with_first(spark: SparkSession, path: str) -> DataFrame:
    """The segments with ``first``: the ids of all parts before theirs. There is one row per part to sum."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    totals = segments.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.groupBy("part").agg(F.sum("n").alias("n"))
    firsts = firsts.select("part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("first"))
    return segments.join(firsts, "part").repartition(F.col("part"), F.col("segment"))
