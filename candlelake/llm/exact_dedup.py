"""Exact deduplication through a cuckoo-filter index of live text digests."""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.llm.words import utf8_buffer
from candlelake.session import new_run_dir

_DIGESTS = "doc_id long, digest binary"
_LIVE = "digest binary, keep_id long, group_size long"
_SLOTS = 4


class CuckooIndex:
    """Live 32-byte digests with the entry that each stands for.

    A digest's 16-bit fingerprint sits in one of two buckets of a cuckoo filter;
    the entry (full digest, ``keep_id``, ``group_size``) sits at the same slot, so a
    fingerprint hit is verified against its bucket's content. Entries can be
    deleted. When an insertion finds no slot after many moves, the index
    doubles and refills itself from the stored digests.
    """

    def __init__(self, buckets: int = 1024, most_moves: int = 200):
        self.most_moves = most_moves
        self.size = 0
        self._clear(1 << max(1, (buckets - 1).bit_length()))

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.marks: list[list[int]] = [[] for _ in range(buckets)]
        self.entries: list[list[tuple[bytes, int | None, int]]] = [[] for _ in range(buckets)]

    @staticmethod
    def _mark(digest: bytes) -> int:
        return int.from_bytes(digest[8:10], "little")

    def _buckets(self, digest: bytes) -> tuple[int, int]:
        first = int.from_bytes(digest[10:18], "little") & self.mask
        return first, self._other(first, self._mark(digest))

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ ((mark + 1) * 0x5BD1E995 & self.mask)

    def _find(self, digest: bytes) -> tuple[int, int] | None:
        mark = self._mark(digest)
        for bucket in self._buckets(digest):
            if mark in self.marks[bucket]:
                for slot, entry in enumerate(self.entries[bucket]):
                    if entry[0] == digest:
                        return bucket, slot
        return None

    def get(self, digest: bytes) -> tuple[bytes, int | None, int] | None:
        """The live entry of ``digest``."""
        at = self._find(digest)
        return self.entries[at[0]][at[1]] if at else None

    def delete(self, digest: bytes) -> bool:
        """Remove the entry of ``digest``; whether there was one."""
        at = self._find(digest)
        if at:
            self.marks[at[0]].pop(at[1])
            self.entries[at[0]].pop(at[1])
            self.size -= 1
        return at is not None

    def insert(self, digest: bytes, keep_id: int | None, group_size: int) -> None:
        """Add the entry of a digest that is not live."""
        self.size += 1
        waiting = [(digest, keep_id, group_size)]
        while waiting:
            left_over = self._place(waiting.pop())
            if left_over:
                waiting += [left_over, *self]
                self._clear(2 * (self.mask + 1))

    def _place(self, entry: tuple[bytes, int | None, int]) -> tuple[bytes, int | None, int] | None:
        """Put an entry in one of its buckets, moving others; returns the entry left over, if any."""
        mark = self._mark(entry[0])
        bucket, other = self._buckets(entry[0])
        if len(self.marks[bucket]) >= _SLOTS:
            bucket = other
        for move in range(self.most_moves):
            marks, entries = self.marks[bucket], self.entries[bucket]
            if len(marks) < _SLOTS:
                marks.append(mark)
                entries.append(entry)
                return None
            slot = move % _SLOTS
            marks[slot], mark = mark, marks[slot]
            entries[slot], entry = entry, entries[slot]
            bucket = self._other(bucket, mark)
        return entry

    def __iter__(self) -> Iterator[tuple[bytes, int | None, int]]:
        return (entry for bucket in self.entries for entry in bucket)


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 of each whole text, lower-cased in A-Z only; NULL counts as empty."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = utf8_buffer(batch.column(1))
            text = memoryview(data.lower())  # of bytes, this lower-cases ASCII letters only
            sums = [hashlib.sha256(text[a:b]).digest() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums, pa.binary())], names=["doc_id", "digest"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(digest, _DIGESTS)


def _index_live(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep one live entry per digest: a newer document's entry replaces the older one."""
    index = CuckooIndex()
    for batch in batches:
        for digest, keep_id, size in zip(*(column.to_pylist() for column in batch.columns)):
            held = index.get(digest)
            if held:
                index.delete(digest)
                ids = [i for i in (held[1], keep_id) if i is not None]
                keep_id, size = max(ids, default=None), held[2] + size
            index.insert(digest, keep_id, size)
    rows = list(index)
    for at in range(0, len(rows), 10_000):
        columns = zip(*rows[at : at + 10_000])
        arrays = [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(arrays, names=["digest", "keep_id", "group_size"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which document stays of every group of equal texts: the one with the largest ``doc_id``.

    Needs ``doc_id`` and ``text``; other columns are ignored. Texts are equal when
    identical after lower-casing A-Z; NULL counts as empty. Returns one row
    per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``
    (of the lower-cased text). Rows that repeat a ``doc_id`` with the same text are
    all marked alike; a row without ``doc_id`` stays only if its whole group has none.

    Digests are written once to the shared folder. Each task first indexes its
    own rows, so a text that fills a third of the table reaches the second,
    shuffled indexing as one row per task.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "digests")
    text_digests(docs).write.parquet(path)
    digests = spark.read.schema(_DIGESTS).parquet(path)
    single = digests.select("digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    live = single.mapInArrow(_index_live, _LIVE).repartition("digest").mapInArrow(_index_live, _LIVE)
    return digests.join(live, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns.

    Rows are told apart by id and text: different texts that share an id all stay, rows
    that repeat both stay once. Of equal texts, one row without ``doc_id`` stays if none has an id.
    """
    lower = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    digest, doc_id = F.sha2(lower, 256), F.col("doc_id").cast("long")
    dropped = exact_duplicates(docs).where("NOT kept").select(F.col("doc_id").alias("_dropped_id"), F.col("text_sha256").alias("_dropped_text"))
    same = doc_id.eqNullSafe(F.col("_dropped_id")) & (digest == F.col("_dropped_text"))
    kept = docs.join(dropped, same, "left_anti").withColumn("_digest", digest)
    return kept.dropDuplicates(["doc_id", "_digest"]).drop("_digest")
