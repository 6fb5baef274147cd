"""Benchmark decontamination: find test passages in training documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.llm.rows import drop_rows
from candlelake.llm.words import ALPHANUMERIC, Words, find_words, gram_hashes
from candlelake.session import new_run_dir

_SPANS = "row long, doc_id long, n_words long, spans array<struct<first:long,last:long>>, items array<string>"
_FILTER_BITS = 23


class WindowSet:
    """The windows of a part of the benchmark, as a hash set that can be broadcast.

    Holds for each window length the sorted window hashes and the windows' places in the
    benchmark's text, which a hit is verified against: some 50 bytes for each word.
    """

    def __init__(self, items: list[tuple[str, str]], width: int):
        self.names = [item for item, _ in items]
        self.words = words = find_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC)
        sizes = np.minimum(np.diff(words.limits), width)
        self.keys, self.places, self.seen, self.found = {}, {}, {}, {}
        for n in np.unique(sizes[sizes > 0]).tolist():
            # Windows begin wherever ``n`` words are left; shorter items have just one.
            begins = [np.arange(words.limits[k], words.limits[k + 1] - n + 1) for k in np.flatnonzero(sizes == n)]
            places = np.concatenate(begins)
            keys = gram_hashes(words.hashes, n)[places]
            order = np.argsort(keys)
            self.keys[n], self.places[n] = keys[order], places[order]
            self.seen[n] = np.zeros(1 << _FILTER_BITS, dtype=bool)  # rules out nearly every other window
            self.seen[n][keys >> np.uint64(64 - _FILTER_BITS)] = True

    def _window(self, n: int, key: np.uint64) -> tuple[tuple[bytes, ...], set[str]]:
        """The words of a window and the items that have it."""
        known = self.found.get((n, key))
        if known is None:
            first, last = (int(np.searchsorted(self.keys[n], key, side=side)) for side in ("left", "right"))
            places = self.places[n][first:last]
            owners = np.unique(np.searchsorted(self.words.limits, places, side="right") - 1)
            known = self.found[n, key] = word_texts(self.words, int(places[0]), n), {self.names[k] for k in owners.tolist()}
        return known

    def hits(self, words: Words) -> Iterator[tuple[int, int, set[str]]]:
        """First word, length and items of every verified window in a batch of texts, texts' limits aside."""
        for n, keys in self.keys.items():
            grams = gram_hashes(words.hashes, n)
            maybe = np.flatnonzero(self.seen[n][grams >> np.uint64(64 - _FILTER_BITS)])
            place = np.minimum(np.searchsorted(keys, grams[maybe]), len(keys) - 1)
            for at in maybe[keys[place] == grams[maybe]].tolist():
                text, owners = self._window(n, grams[at])
                if word_texts(words, at, n) == text:
                    yield at, n, owners


def word_texts(words: Words, at: int, n: int) -> tuple[bytes, ...]:
    """The ``n`` words from place ``at`` on."""
    return tuple(words.data[words.starts[k] : words.ends[k]] for k in range(at, at + n))


def _benchmark_parts(benchmark: DataFrame, part_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The items with text, as lists of at most about ``part_bytes`` of text each."""
    rows = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL")
    rows = rows.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    part, size = [], 0
    for row in rows.distinct().toLocalIterator():
        part.append((row["item"], row["text"]))
        size += len(row["text"])
        if size >= part_bytes:
            yield part
            part, size = [], 0
    if part:
        yield part


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, width: int = 10, part_bytes: int = 16 << 20) -> DataFrame:
    """Word spans of every document that occur in the benchmark.

    A window is ``width`` consecutive words of an item, or all its words if it has
    fewer. Words are runs of letters and digits, lower-cased in A-Z. Returns
    ``row`` (a key of the input row), ``doc_id``, ``n_words``, ``spans`` (merged word places, ``last`` included) and
    ``items`` (ids of the items found, as sorted strings) per document and part
    of the benchmark: a part holds ``part_bytes`` of text at most, which bounds what
    is broadcast, and each part scans the documents once.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.monotonically_increasing_id().alias("row"))
    parts = [spark.sparkContext.broadcast((part, width)) for part in _benchmark_parts(benchmark, part_bytes)]
    if len(parts) > 1:  # stored, so that every scan sees the same keys
        path = new_run_dir(spark, "keyed-texts")
        texts.write.parquet(path)
        texts = spark.read.schema("doc_id long, text string, row long").parquet(path)
    scans = [texts.mapInArrow(_scanner(part), _SPANS) for part in parts or [spark.sparkContext.broadcast(([], width))]]
    return reduce(DataFrame.unionByName, scans)


def _scanner(windows):
    """Scan batches of documents for the windows of a broadcast part of the benchmark."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window_set = WindowSet(*windows.value)
        types = pa.schema(
            [
                ("row", pa.int64()),
                ("doc_id", pa.int64()),
                ("n_words", pa.int64()),
                ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                ("items", pa.list_(pa.string())),
            ]
        )
        for batch in batches:
            words = find_words(batch.column(1), ALPHANUMERIC)
            spans: dict[int, list[list[int]]] = defaultdict(list)
            items: dict[int, set[str]] = defaultdict(set)
            for at, n, owners in sorted(window_set.hits(words), key=lambda hit: hit[:2]):
                doc = int(np.searchsorted(words.limits, at, side="right")) - 1
                if at + n > words.limits[doc + 1]:
                    continue  # it would reach into the next document
                items[doc] |= owners
                first = at - int(words.limits[doc])
                if spans[doc] and first <= spans[doc][-1][1] + 1:
                    spans[doc][-1][1] = max(spans[doc][-1][1], first + n - 1)
                else:
                    spans[doc].append([first, first + n - 1])
            rows = len(batch)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(2),
                    batch.column(0),
                    pa.array(np.diff(words.limits), pa.int64()),
                    pa.array([[{"first": a, "last": b} for a, b in spans.get(k, [])] for k in range(rows)], types.field("spans").type),
                    pa.array([sorted(items.get(k, ())) for k in range(rows)], types.field("items").type),
                ],
                schema=types,
            )

    return scan


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10, part_bytes: int = 16 << 20) -> DataFrame:
    """How much of each document occurs in the benchmark.

    Needs ``doc_id`` and ``text`` of ``docs`` and ``item_id`` and ``text`` of ``benchmark``;
    items without id or text are ignored. Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence), ``n_items``,
    ``items_sha256`` (of the sorted item ids, joined by commas) and
    ``contaminated``. A NULL or empty text has no words.
    """
    sizes = benchmark.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    found = benchmark_spans(docs, benchmark, width, part_bytes)
    if sizes > part_bytes:
        found = found.groupBy("row").agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_words").alias("n_words"),
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
        # Spans of different parts can overlap: go through them in order, counting only new words.
        count = F.aggregate(
            F.array_sort("spans"),
            F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("end")),
            lambda s, x: F.struct(
                (s["n"] + F.greatest(F.lit(0), x["last"] - F.greatest(s["end"], x["first"] - 1))).alias("n"),
                F.greatest(s["end"], x["last"]).alias("end"),
            ),
            lambda s: s["n"],
        )
    else:
        count = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"] + 1)
    return found.select(
        "doc_id",
        "n_words",
        count.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The documents that share no window with the benchmark, with all their columns.

    Every row is judged by its own text, whatever others have its ``doc_id``.
    """
    return drop_rows(docs, lambda keyed: contamination(keyed, benchmark, width).where("contaminated"))


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, part_bytes: int = 16 << 20
) -> DataFrame:
    """The documents with every benchmark passage cut out of ``text``; other columns stay as they are.

    A benchmark of several parts is applied part by part.
    """
    names, schema = docs.columns, docs.schema

    def cutter(windows):
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            window_set = WindowSet(*windows.value)
            for batch in batches:
                texts = batch.column(names.index("text"))
                words = find_words(texts, ALPHANUMERIC)
                inside = defaultdict(set)
                for at, n, _ in window_set.hits(words):
                    doc = int(np.searchsorted(words.limits, at, side="right")) - 1
                    if at + n <= words.limits[doc + 1]:
                        inside[doc].update(range(at, at + n))
                cleaned = texts.to_pylist()
                for doc, places in inside.items():
                    cleaned[doc] = _without(cleaned[doc].encode(), words, doc, places)
                columns = [pa.array(cleaned, texts.type) if n == "text" else c for n, c in zip(names, batch.columns)]
                yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

        return cut

    for part in _benchmark_parts(benchmark, part_bytes):
        docs = docs.mapInArrow(cutter(docs.sparkSession.sparkContext.broadcast((part, width))), schema)
    return docs


def _without(text: bytes, words: Words, doc: int, places: set[int]) -> str:
    """``text`` without the words at ``places`` and what separates them from the next word."""
    first, last = int(words.limits[doc]), int(words.limits[doc + 1])
    shift = _text_start(words, doc, text)
    kept, at = [], 0
    for k in range(first, last):
        if k in places:
            kept.append(text[at : words.starts[k] - shift])
            at = int(words.starts[k + 1]) - shift if k + 1 < last else int(words.ends[k]) - shift
    return b"".join([*kept, text[at:]]).decode()


def _text_start(words: Words, doc: int, text: bytes) -> int:
    """Where the text's bytes begin in the batch: its first word's place less the place within the text."""
    first = int(words.limits[doc])
    lead = next(k for k, b in enumerate(text.lower()) if ALPHANUMERIC[b])
    return int(words.starts[first]) - lead

