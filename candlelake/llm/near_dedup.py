"""Near-duplicate documents by MinHash over word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.llm.rows import drop_rows
from candlelake.llm.similarity import SetTest, band_keys, hash_minima, shared_buckets, similar_groups
from candlelake.llm.words import VISIBLE, find_words, mix, shingle_sets
from candlelake.session import new_run_dir, stored_once

_BANDS, _ROWS = 32, 5
_SIGNED = "doc_id long, n_shingles long, id long, keys array<long>, signature binary"


def _set_id(shingles: np.ndarray) -> int | None:
    """A 64-bit hash of a shingle set; None for the empty set."""
    if not len(shingles):
        return None
    total = np.sum(mix(shingles), dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0].astype(np.int64))


def _lists(values: np.ndarray) -> pa.Array:
    """Rows of a matrix as an Arrow column of lists."""
    limits = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(limits), pa.array(values.ravel()))


def sign_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: the size and id of its shingle set, its band keys and its signature.

    The signature holds the low 16 bits of every minimum.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                sets = shingle_sets(find_words(batch.column(1), VISIBLE), shingle_words)
                sizes = np.array([len(x) for x in sets])
                limits = np.concatenate([[0], np.cumsum(sizes)])
                minima = hash_minima((np.concatenate(sets) >> np.uint64(32)).astype(np.uint32), limits, _BANDS * _ROWS)
                columns = [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array([_set_id(x) for x in sets], pa.int64()),
                    _lists(band_keys(minima, _ROWS)),
                    pa.array([row.tobytes() for row in minima.astype("<u2")], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "id", "keys", "signature"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, _SIGNED)


def _shingles_of(docs: DataFrame, signed: DataFrame, shingle_words: int):
    """Reads the shingle sets of wanted set ids from one document each, beside their band keys and signatures."""

    def contents(wanted: DataFrame) -> DataFrame:
        chosen = signed.join(wanted, "id", "left_semi").groupBy("id").agg(F.min("doc_id").alias("doc_id"))
        texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(chosen, "doc_id")

        def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sets = shingle_sets(find_words(batch.column(1), VISIBLE), shingle_words)
                ids, facts = pa.array([_set_id(x) for x in sets], pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())
                yield pa.RecordBatch.from_arrays([ids, facts], names=["id", "facts"])

        facts = texts.select("id", "text").mapInArrow(shingle, "id long, facts binary")
        known = signed.select("id", "keys", "signature").join(wanted, "id", "left_semi").dropDuplicates(["id"])
        return known.join(facts.dropDuplicates(["id"]), "id")

    return contents


def _read_set(facts: bytes) -> np.ndarray:
    return np.frombuffer(facts, dtype=np.uint64)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    Needs ``doc_id`` and ``text``; other columns are ignored. A-Z is lower-cased and
    words are separated by ASCII white space. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the least ``doc_id`` reachable over
    links, itself included) and ``kept`` (it is that document). A text with fewer words than a
    shingle is one shingle; NULL, empty or blank texts are linked with nothing. Documents
    without ``doc_id`` have a NULL component of their own and are kept.

    32 bands of 5 minima miss a pair at similarity 0.8 with a probability of
    3e-6. Candidates must agree in their signatures and are then confirmed on full sets.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "signatures")
    sign_documents(docs, shingle_words).write.parquet(path)
    signed = spark.read.schema(_SIGNED).parquet(path)
    named = signed.where("id IS NOT NULL AND doc_id IS NOT NULL")
    members = stored_once(shared_buckets(named), "buckets")
    once = named.select("id", "signature").join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    once = stored_once(once, "set-signatures")
    groups = similar_groups(members, once, _shingles_of(docs, named, shingle_words), SetTest(_read_set, percent, percent / 100 - 0.15))
    grouped = signed.select("doc_id", "n_shingles", "id").join(groups, "id", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "id"))
    least = grouped.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("least"))
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id"))
    return grouped.join(least, "component", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Rows are told apart by id and text, so different texts that share an id, or have none, are documents of their own.
    """
    return drop_rows(docs, lambda keyed: near_duplicates(keyed, shingle_words, percent).where("NOT kept"))
