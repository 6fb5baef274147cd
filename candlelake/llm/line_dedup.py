"""Near-duplicate lines: keep one line of every group of similar ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.llm.similarity import SetTest, band_keys, cut_keys, hash_minima, pack_buckets, pack_signatures, shared_in_cells, similar_groups
from candlelake.llm.words import mix
from candlelake.session import stored_once

#: Lines are compared by shingles of three bytes, of which one changed letter touches few. Long unrelated
#: texts share most of these, so half of the shingles of eight bytes must agree, too: edits that leave
#: 80% of the short ones leave at least 54% of the long ones.
_WIDTHS, _LONG_PERCENT = (3, 8), 50
#: Buckets come from shingles of six bytes, of which unrelated lines share fewer.
_BANDS, _ROWS, _KEY_WIDTH = 28, 3, 6
#: A signature has the low bits of this many minima. Lines at the limit share 64% of their six-byte shingles, and
#: the signatures of about one pair in a million such agree in less than the least share.
_SIGNED, _LEAST_SHARE = 64, 0.375
#: Lines are packed for the search in parts of this many, and about this many band keys make a cell.
_PART, _CELL = 100_000, 1 << 19


def _line_key(line: str) -> bytes:
    """What counts of a line: its lower-cased text with single spaces."""
    return " ".join(line.lower().split()).encode()


def _line_id(key: bytes) -> int | None:
    """A 64-bit hash of a line; None for a blank one."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(key)).astype(np.int64)) if key else None


def _shingles(data: bytes, width: int) -> np.ndarray:
    """Every run of ``width`` (at most eight) bytes, as a number; shorter text is one shingle."""
    data = data.ljust(width, b"\0")
    runs = np.ndarray((len(data) - width + 1,), dtype="<u8", buffer=data + b"\0" * (8 - width), strides=(1,))
    return runs & np.uint64((1 << 8 * width) - 1)


def _shingle_sets(data: bytes) -> list[np.ndarray]:
    """The sets by which a line is compared."""
    return [np.unique(_shingles(data, width)) for width in _WIDTHS]


def _sign_lines(keys: list[bytes]) -> np.ndarray:
    """The hash minima of each line, one row per line."""
    width = _KEY_WIDTH
    padded = [key.ljust(width, b"\0") for key in keys]
    begins = np.concatenate([[0], np.cumsum([len(x) for x in padded])])
    shingles = (mix(_shingles(b"".join(padded) + b"\0" * (width - 1), width)) >> np.uint64(32)).astype(np.uint32)
    # Shingles that reach into the next line do not count.
    inside = np.ones(len(shingles), dtype=bool)
    for k in range(1, width):
        inside[begins[1:] - k] = False
    limits = np.concatenate([[0], np.cumsum(np.diff(begins) - (width - 1))])
    return hash_minima(shingles[inside], limits, _BANDS * _ROWS)


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple[int, int, int]], dict[int, tuple[int, bytes]]]]:
    """``doc_id``, line number and id of the lines of a few hundred documents at a time, and where each different line comes first.

    Blank lines are left out.
    """
    for whole in batches:
        for at in range(0, len(whole), 500):
            rows, new = [], {}
            for doc_id, text in zip(*(column.to_pylist() for column in whole.slice(at, 500).columns)):
                for number, line in enumerate((text or "").split("\n")):
                    key = _line_key(line)
                    if key:
                        line_id = _line_id(key)
                        new.setdefault(line_id, (len(rows), key))
                        rows.append((doc_id, number, line_id))
            if rows:
                yield rows, new


def _split_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no``, ``id`` and ``signature`` of every line that is not blank.

    A line that comes again within a batch has no signature: the first one stands for it.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, new in _read_lines(batches):
            signatures = [None] * len(rows)
            for (k, _), signature in zip(new.values(), pack_signatures(_sign_lines([key for _, key in new.values()])[:, :_SIGNED])):
                signatures[k] = signature
            doc_ids, numbers, ids = zip(*rows)
            columns = [pa.array(doc_ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(ids, pa.int64()), pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "line_no", "id", "signature"])

    return docs.mapInArrow(split, "doc_id long, line_no int, id long, signature binary")


def _packed_buckets(docs: DataFrame, cells: int) -> DataFrame:
    """The band keys of all lines, packed by cell."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part: dict[int, np.ndarray] = {}
        whole = lambda: pack_buckets(np.stack(list(part.values())), np.array(list(part), dtype=np.int64), cells)
        for _, new in _read_lines(batches):
            new = {line_id: key for line_id, (_, key) in new.items() if line_id not in part}
            if new:
                part.update(zip(new, band_keys(_sign_lines(list(new.values())), _ROWS)))
            if len(part) >= _PART:
                yield whole()
                part.clear()
        if part:
            yield whole()

    return docs.mapInArrow(pack, "place long, data binary")


def _texts_of(docs: DataFrame, lines: DataFrame, cells: int):
    """Reads the wanted lines' texts, each from the first document that has it, and signs them again."""

    def contents(wanted: DataFrame) -> DataFrame:
        chosen = lines.where("signature IS NOT NULL").select("doc_id", "line_no", "id").join(wanted, "id", "left_semi").groupBy("id")
        chosen = chosen.agg(F.min(F.struct("doc_id", "line_no")).alias("at")).select("at.*")
        chosen = chosen.groupBy("doc_id").agg(F.collect_list("line_no").alias("numbers"))

        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), 500):
                    rows = batch.slice(at, 500)
                    facts = []
                    for text, numbers in zip(rows.column("text").to_pylist(), rows.column("numbers").to_pylist()):
                        split = (text or "").split("\n")
                        facts += [key for key in (_line_key(split[n]) for n in numbers if n < len(split)) if key]
                    if not facts:
                        continue
                    minima = _sign_lines(facts)
                    keys = cut_keys(band_keys(minima, _ROWS), cells)
                    limits = np.arange(0, keys.size + 1, _BANDS, dtype=np.int32)
                    columns = [
                        pa.array([_line_id(key) for key in facts], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(limits), pa.array(keys.ravel())),
                        pa.array(pack_signatures(minima[:, :_SIGNED]), pa.binary()),
                        pa.array(facts, pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "keys", "signature", "facts"])

        return docs.join(chosen, "doc_id").select("text", "numbers").mapInArrow(pick, "id long, keys array<long>, signature binary, facts binary")

    return contents


def dedup_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Every document without the lines that repeat, exactly or nearly, an earlier line of any document.

    Needs ``doc_id`` and ``text``; other columns are ignored. Lines are compared after lower-casing and collapsing white
    space. Two are linked if their sets of three-byte shingles have a Jaccard similarity of ``percent`` / 100 and those of
    eight-byte shingles one of a half, whatever their length. Of each connected group
    the line with the least ``doc_id`` and line number stays. Blank lines stay.
    Returns one row per input row: ``doc_id``, ``n_lines``, ``n_dropped`` and ``text``. A NULL text
    stays NULL and has no lines; documents without ``doc_id`` are returned
    whole. If a ``doc_id`` comes with several texts, a line number is dropped from all of them, so ids should be unique.

    Lines are found by shingles of six bytes: 28 bands of 3 minima miss a pair at the limit of 80%, with its edits spread evenly,
    with a probability of 0.0003, and a line of 50 letters with one changed with one in ten million. Much lower limits need more bands.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    named = texts.where("doc_id IS NOT NULL")
    lines = stored_once(_split_lines(named), "lines")
    signed = lines.where("signature IS NOT NULL").select("id", "signature")
    cells = 1 << (signed.count() * _BANDS // _CELL).bit_length()
    members = stored_once(shared_in_cells(_packed_buckets(named, cells)), "line-buckets")
    signed = stored_once(signed.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "line-signatures")
    test = SetTest(_shingle_sets, [percent, _LONG_PERCENT], _LEAST_SHARE, packed=True)
    groups = similar_groups(members, signed, _texts_of(texts, lines, cells), test)
    placed = lines.select("doc_id", "line_no", "id").join(groups, "id", "left")
    placed = placed.select("doc_id", "line_no", F.coalesce("component", "id").alias("component"))
    at = F.struct("doc_id", "line_no")
    kept = placed.groupBy("component").agg(F.min(at).alias("first"), F.count("*").alias("n")).where("n > 1")
    dropped = placed.join(kept, "component").where(at != F.col("first"))
    dropped = dropped.groupBy("doc_id").agg(F.collect_set("line_no").alias("dropped"))

    split = F.split("text", "\n", -1)
    numbers = F.coalesce("dropped", F.array().cast("array<int>"))
    staying = F.filter(split, lambda line, k: ~F.array_contains(numbers, k))
    return texts.join(dropped, "doc_id", "left").select(
        "doc_id",
        F.when(F.col("text").isNull(), 0).otherwise(F.size(split)).cast("long").alias("n_lines"),
        F.size(numbers).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(staying, "\n")).alias("text"),
    )
