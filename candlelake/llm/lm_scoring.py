"""Score documents by the difference of two language models' cross-entropies.

A document that a model of chosen target text predicts better than a model of the
whole corpus resembles the target. Both models are interpolated bigram
models over the same vocabulary and are counted and smoothed alike.

Words and bigrams are counted exactly, by 64-bit keys. Documents are handled in blocks: each block
counts its own distinct keys, the counts of all blocks are added up by ranges of keys, and
every block gets back the sums of the keys that it has. No task holds the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.llm.words import VISIBLE, Words, find_words, mix
from candlelake.session import new_run_dir

_START = np.uint64(0x5EED)
_STRENGTH = 10.0
_WORD = np.uint64(1)
_BLOCKS = "block long, docs binary"
_COUNTS = "block long, part long, grams binary, background binary, chosen binary"
_SUMS = "block long, part long, background binary, chosen binary, n_distinct long, n_background long, n_chosen long"


def _gram_keys(words: Words) -> np.ndarray:
    """The keys of all words, then those of every word with the one before it; the last bit is set for words."""
    before = np.empty_like(words.hashes)
    before[1:] = words.hashes[:-1]
    before[words.limits[:-1][words.limits[:-1] < words.limits[1:]]] = _START
    return np.concatenate([words.hashes | _WORD, mix(before * np.uint64(3) + words.hashes) & ~_WORD])


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes: first the lowest byte of each, then the next ones."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], decompressed_size=8 * size, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view("<u8").ravel()


@dataclass
class Vocabulary:
    """The number of distinct words, and of all words in the background and in the target."""

    distinct: int
    totals: np.ndarray

    def mean_losses(self, grams: np.ndarray, sums: np.ndarray, in_target: bool) -> np.ndarray:
        """Mean loss per word of one text under the background and the target model.

        ``grams`` has the text's words and its bigrams as rows of ``sums``, which holds their counts in both.
        The text's own counts are taken off first, so no text is scored by a model that has seen it. The
        background's counts are scaled to the target's size, so both models are smoothed to the same degree.
        A word's probability is its share of all words with one added to every word of the vocabulary; the
        bigram's share among the words after its first one is mixed in by how often that word came.
        """
        own = np.array([1.0, float(in_target)])
        total = np.maximum(self.totals - grams.shape[1] * own, 1.0)
        scale = np.array([total[1] / total[0], 1.0])
        counts = []
        for places in grams:
            _, same, repeats = np.unique(places, return_inverse=True, return_counts=True)
            counts.append((sums[places] - repeats[same][:, None] * own) * scale)
        before = np.vstack([np.zeros((1, 2)), counts[0][:-1]])
        alone = (counts[0] + 1.0) / (total * scale + self.distinct)
        return -np.log((np.minimum(counts[1], before) + _STRENGTH * alone) / (before + _STRENGTH)).mean(axis=0)


def _with_target(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and whether the document belongs to ``target``.

    The target can be any part of the corpus, so this is a merge join at every size.
    """
    chosen = target.select(F.col("doc_id").cast("long").alias("doc_id")).distinct().withColumn("target", F.lit(True))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(chosen.hint("merge"), "doc_id", "left")
    return texts.withColumn("target", F.coalesce("target", F.lit(False)))


def _cut_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """The documents in compressed blocks of about ``block_bytes`` of text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, size = TaskContext.get().partitionId() << 32, [], 0

        def close() -> pa.RecordBatch:
            docs = pa.Table.from_batches(parts).combine_chunks()
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, docs.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(docs)
            return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block", "docs"])

        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            at = 0
            while at < len(batch):
                ends = size + np.cumsum(sizes[at:], dtype=np.int64)
                end = at + int(np.searchsorted(ends, block_bytes)) + 1
                parts.append(batch.slice(at, end - at))
                size = int(ends[min(end, len(batch)) - at - 1])
                at = end
                if size >= block_bytes:
                    yield close()
                    number, parts, size = number + 1, [], 0
        if parts:
            yield close()

    return texts.mapInArrow(cut, _BLOCKS)


def _read_docs(block: bytes) -> pa.Table:
    return pa.ipc.open_stream(block).read_all()


def _count_blocks(blocks: DataFrame, part_bits: int) -> DataFrame:
    """The counts of each block's keys.

    Keys are cut into 2^``part_bits`` ranges (``part``); a block has a row for each range in which it has keys.
    """

    def count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, docs in zip(*batch.columns):
                yield count(block.as_py(), _read_docs(docs.as_py()))

    def count(block: int, docs: pa.Table) -> pa.RecordBatch:
        words = find_words(docs["text"], VISIBLE)
        keys, places = np.unique(_gram_keys(words), return_inverse=True)
        chosen = np.repeat(docs["target"].to_numpy(), np.diff(words.limits))
        background = np.bincount(places, minlength=len(keys))
        target = np.bincount(places[np.tile(chosen, 2)], minlength=len(keys))
        parts = (keys >> np.uint64(1) >> np.uint64(63 - part_bits)).astype(np.int64)
        found, begins = np.unique(parts, return_index=True)
        cut_up = lambda x: np.split(x, begins[1:])[: len(found)]
        pieces = lambda x: pa.array([_pack(piece) for piece in cut_up(x)], pa.binary())
        columns = [
            pa.array([block] * len(found), pa.int64()),
            pa.array(found),
            pa.array([_pack(np.diff(piece, prepend=np.uint64(0))) for piece in cut_up(keys)], pa.binary()),
            pieces(background),
            pieces(target),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["block", "part", "grams", "background", "chosen"])

    return blocks.mapInArrow(count_all, _COUNTS)


def _add_up(part: pa.Table) -> pa.Table:
    """For each block, the counts over all blocks of its keys in one range; a row without ``block`` sums up the range's words."""
    pieces = [np.cumsum(_unpack(x), dtype=np.uint64) for x in part["grams"].to_pylist()]
    keys, places = np.unique(np.concatenate(pieces), return_inverse=True)
    limits = np.cumsum([len(x) for x in pieces])[:-1]
    is_word = (keys & _WORD) == _WORD
    columns, totals = [], []
    for name in ("background", "chosen"):
        own = np.concatenate([_unpack(x) for x in part[name].to_pylist()])
        sums = np.bincount(places, weights=own, minlength=len(keys)).astype(np.int64)
        columns.append(pa.array([*map(_pack, np.split(sums[places], limits)), None], pa.binary()))
        totals.append(int(sums[is_word].sum()))
    last = lambda value: pa.array([None] * len(pieces) + [value], pa.int64())
    numbers = [pa.array([*part[name].to_pylist(), None], pa.int64()) for name in ("block", "part")]
    names = [field.split()[0] for field in _SUMS.split(", ")]
    return pa.Table.from_arrays([*numbers, *columns, last(int(is_word.sum())), *map(last, totals)], names=names)


def score_documents(docs: DataFrame, target: DataFrame, block_bytes: int = 4 << 20) -> DataFrame:
    """How much better a model of the ``target`` documents predicts each document than a model of all does.

    Needs ``doc_id`` and ``text`` of ``docs`` and ``doc_id`` of ``target``; other columns are
    ignored. Returns one row per input row: ``doc_id``, ``n_words``, ``target_loss`` and
    ``background_loss`` (mean nats per word) and ``score``, the background's loss minus the
    target's: the higher, the closer to the target. A NULL text or one without words has NULL losses and score 0.

    A task handles about ``block_bytes`` of text, or the counts from as much text, at a time.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "ngram-counts")
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    part_bits = min(40, (size // block_bytes).bit_length())
    _cut_blocks(_with_target(docs, target), block_bytes).write.parquet(f"{path}/blocks")
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    _count_blocks(blocks, part_bits).groupBy("part").applyInArrow(_add_up, _SUMS).write.parquet(f"{path}/sums")
    sums = spark.read.schema(_SUMS).parquet(f"{path}/sums")
    distinct, *totals = sums.where("block IS NULL").agg(*(F.sum(f"n_{x}") for x in ("distinct", "background", "chosen"))).first()
    vocabulary = Vocabulary(distinct or 0, np.array([x or 0 for x in totals], dtype=float))

    def score(block: pa.Table, parts: pa.Table) -> pa.Table:
        texts = _read_docs(block["docs"][0].as_py())
        words = find_words(texts["text"], VISIBLE)
        _, places = np.unique(_gram_keys(words), return_inverse=True)
        grams = places.reshape(2, -1)
        parts = parts.sort_by("part")
        counts = [[np.zeros(0), *map(_unpack, parts[x].to_pylist())] for x in ("background", "chosen")]
        known = np.stack([np.concatenate(x) for x in counts], axis=1)
        sizes, losses = np.diff(words.limits), np.zeros((len(texts), 2))
        for k, in_target in enumerate(texts["target"].to_pylist()):
            if sizes[k]:
                losses[k] = vocabulary.mean_losses(grams[:, words.limits[k] : words.limits[k + 1]], known, in_target)
        columns = [texts["doc_id"], pa.array(sizes, pa.int64())]
        columns += [pa.array(losses[:, k], mask=sizes == 0) for k in (1, 0)]
        columns.append(pa.array(losses[:, 0] - losses[:, 1]))
        return pa.Table.from_arrays(columns, names=["doc_id", "n_words", "target_loss", "background_loss", "score"])

    kinds = "doc_id long, n_words long, target_loss double, background_loss double, score double"
    parts = sums.where("block IS NOT NULL").select("block", "part", "background", "chosen")
    return blocks.groupBy("block").cogroup(parts.groupBy("block")).applyInArrow(score, kinds)
