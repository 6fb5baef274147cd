"""Best-fit packing of documents into token sequences of a fixed capacity."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.llm.tokens import END_ID, ID_BYTES, TextEncoder, read_tokenizer
from candlelake.session import new_run_dir

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECES}, sequence_id long, offset long"

_GROUP = 4096
_END = END_ID.to_bytes(ID_BYTES, "little")


class OpenBins:
    """A bounded number of open sequences, found by their free space.

    Bit ``f`` of a bitset says that some open sequence has ``f`` free places, so
    the best fit for a piece is the lowest set bit at or above its length. When
    one more sequence than allowed would be open, the fullest is closed.
    """

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.free = 0
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = 0
        self.made = 0

    def _take(self, room: int) -> int:
        found = self.bins[room].pop()
        if not self.bins[room]:
            self.free &= ~(1 << room)
        self.open -= 1
        return found

    def put(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of ``length`` tokens, and the piece's place in it."""
        fitting = self.free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = self._take(room)
        else:
            room, number = self.capacity, self.made
            self.made += 1
        left = room - length
        if left:
            if self.open == self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
            self.bins[left].append(number)
            self.free |= 1 << left
            self.open += 1
        return number, self.capacity - room


def document_pieces(docs: DataFrame, capacity: int, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every text plus the end id, cut where longer than ``capacity``.

    Only the first piece of a cut document can be shorter than ``capacity``.
    A NULL or empty text is the end id alone.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(definition.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + _END
                total = len(ids) // ID_BYTES
                at, end = 0, total % capacity or min(total, capacity)
                for piece in range(-(-total // capacity)):
                    rows.append((doc_id, piece, at, end - at, zlib.crc32(ids[at * ID_BYTES : end * ID_BYTES])))
                    at, end = end, end + capacity
            if rows:
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer: str | None = None,
    most_open: int = 4096,
    tokens_per_task: int = 1 << 26,
) -> DataFrame:
    """Place the token ids of all documents in sequences of at most ``capacity`` tokens.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its place
    in the sequence, without gaps). Repeated rows are packed as often as they
    come; an empty table gives an empty result.

    Texts are encoded once into a table of piece lengths in the shared folder.
    The pieces are then dealt out evenly, about ``tokens_per_task`` tokens to a
    task, and each task packs its share with at most ``most_open`` open
    sequences. It takes the pieces in groups of a few thousand, longest first,
    which leaves short ones to fill the gaps.
    """
    if capacity < 1 or most_open < 1:
        raise ValueError("capacity and most_open must be at least 1")
    spark = docs.sparkSession
    path = new_run_dir(spark, "pieces")
    document_pieces(docs, capacity, tokenizer).write.parquet(path)
    pieces = spark.read.schema(PIECES).parquet(path)
    tokens = pieces.agg(F.sum("length")).first()[0] or 0

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, most_open)
        first = TaskContext.get().partitionId() << 40
        for whole in batches:
            for at in range(0, len(whole), _GROUP):
                batch = whole.slice(at, _GROUP)
                batch = batch.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
                placed = [bins.put(n) for n in batch.column("length").to_pylist()]
                numbers, offsets = zip(*placed)
                new = [pa.array([first + n for n in numbers], pa.int64()), pa.array(offsets, pa.int64())]
                yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, "sequence_id", "offset"])

    # The order within a task is fixed, so a repeated task numbers its sequences as before.
    dealt = pieces.repartition(max(1, round(tokens / tokens_per_task)), "doc_id", "piece")
    return dealt.sortWithinPartitions(F.xxhash64("doc_id", "piece"), "doc_id", "piece").mapInArrow(pack, PACKED)
