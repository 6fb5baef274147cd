"""Language identification as a mixture of languages within each document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.llm.rows import drop_rows
from candlelake.llm.words import byte_table, find_words, mix

UNDETERMINED = "und"
_GRAM = 3
_BUCKET_BITS = 15
#: Documents handled at once, which bounds a task's memory.
_SLICE = 50
_LETTER = regex.compile(r"\p{L}")
#: Letters of words: a-z after lower-casing, and every non-ASCII character.
_LETTERS = byte_table(lambda b: 0x61 <= b <= 0x7A or b >= 0x80)


def _word_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the words' byte trigrams, where each word's trigrams begin, and each text's first word.

    A word counts with a space at either end.
    """
    words = find_words(texts, _LETTERS)
    if not len(words.starts):
        return np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.int64), words.limits
    sizes = words.ends - words.starts
    begins = np.concatenate([[0], np.cumsum(sizes)])
    # The place of each trigram's middle byte: every byte of every word in turn.
    middle = np.arange(begins[-1]) + np.repeat(words.starts - begins[:-1], sizes)
    data = np.frombuffer(b" " + words.data + b" ", dtype=np.uint8).astype(np.uint32)
    before, after = data[middle], data[middle + 2]
    before[begins[:-1]] = 0x20
    after[begins[1:] - 1] = 0x20
    grams = (before << np.uint32(16) | data[middle + 1] << np.uint32(8) | after) * np.uint32(2654435761)
    return (grams >> np.uint32(32 - _BUCKET_BITS)).astype(np.int64), begins, words.limits


@dataclass
class LanguageModel:
    """Log-probabilities of trigram buckets, one column per language."""

    languages: list[str]
    scores: np.ndarray

    def proportions(self, words: np.ndarray, rounds: int = 12) -> np.ndarray:
        """Each language's share in words with the given log-likelihoods, by expectation-maximisation.

        The language set is chosen by penalised likelihood: the least likely
        language leaves as long as the Bayesian information criterion falls.
        """
        chosen = np.arange(len(self.languages))
        best, best_cost = None, np.inf
        while len(chosen):
            part = words[:, chosen]
            top = part.max(axis=1, keepdims=True)
            likely = np.exp(part - top)
            share = np.full(len(chosen), 1 / len(chosen))
            for _ in range(rounds if len(chosen) > 1 else 0):
                given = likely * share
                given /= given.sum(axis=1, keepdims=True)
                share = given.mean(axis=0)
            cost = len(chosen) * np.log(len(words) + 1) - 2 * float((np.log(likely @ share + 1e-300) + top[:, 0]).sum())
            if cost >= best_cost:
                break
            best, best_cost = (chosen, share), cost
            chosen = np.delete(chosen, share.argmin())
        out = np.zeros(len(self.languages))
        out[best[0]] = best[1]
        return out


def fit_languages(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn trigram probabilities from ``text`` and ``lang`` of all rows that have both.

    The model has a fixed size: 32,768 buckets for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in (whole.slice(at, _SLICE) for whole in batches for at in range(0, len(whole), _SLICE)):
            buckets, begins, limits = _word_grams(batch.column(1))
            for k, lang in enumerate(batch.column(0).to_pylist()):
                own = buckets[begins[limits[k]] : begins[limits[k + 1]]]
                if lang not in totals:
                    totals[lang] = np.zeros(1 << _BUCKET_BITS, dtype=np.int64)
                totals[lang] += np.bincount(own, minlength=1 << _BUCKET_BITS)
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            columns = [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "bucket", "n"])

    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    rows = rows.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    counts = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toPandas()
    languages = sorted(table["lang"].unique())
    scores = np.full((1 << _BUCKET_BITS, len(languages)), smoothing)
    scores[table["bucket"], np.searchsorted(languages, table["lang"])] += table["n"]
    return LanguageModel(languages, np.log(scores / scores.sum(axis=0, keepdims=True)) if languages else scores)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The main language of every whole text.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``lang_pred``, ``score`` (the language's share of the words)
    and ``languages`` (all languages of the chosen set with their shares). A text that is
    NULL or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for whole in batches:
            for at in range(0, len(whole), _SLICE):
                batch = whole.slice(at, _SLICE)
                buckets, begins, limits = _word_grams(batch.column(1))
                likely = np.zeros((len(begins) - 1, len(model.languages)))
                for k in range(len(model.languages) if len(likely) else 0):
                    likely[:, k] = np.add.reduceat(np.ascontiguousarray(model.scores[:, k])[buckets], begins[:-1])
                found = []
                for k, text in enumerate(batch.column(1)):
                    own = likely[limits[k] : limits[k + 1]]
                    if not len(own) or not model.languages or not _LETTER.search(text.as_py()):
                        found.append((UNDETERMINED, 0.0, []))
                        continue
                    shares = model.proportions(own)
                    first = int(shares.argmax())
                    mixture = [(model.languages[j], float(shares[j])) for j in np.argsort(-shares) if shares[j] > 0]
                    found.append((model.languages[first], min(1.0, float(shares[first])), mixture))
                names, scores, mixtures = zip(*found)
                kinds = pa.map_(pa.string(), pa.float64())
                columns = [batch.column(0), pa.array(names), pa.array(scores, pa.float64()), pa.array(mixtures, kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "languages"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(identify, "doc_id long, lang_pred string, score double, languages map<string,double>")


def drop_undetermined(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents in which a language was found, with all their columns.

    A model without languages cannot tell, so all documents with a letter stay.
    """
    if not model.languages:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    return drop_rows(docs, lambda keyed: identify_languages(keyed, model).where(F.col("lang_pred") == UNDETERMINED))
