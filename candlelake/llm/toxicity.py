"""Toxicity scores of texts whose words may be disguised.

Disguised words (``1d10t``, ``s t u p i d``, ``stuuupid``) are read as the output of a noisy
channel: each character could stand for several letters or none, and a Viterbi search finds
the most likely spelling under a character language model. The restored words are then scored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.session import new_run_dir

T = TypeVar("T")

#: Letters that a digit or sign can stand for.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "€": "e",
    "(": "c",
    "*": "aeiou",
}
_SIGNS = re.escape("".join(LOOKALIKES))
_LETTER = r"[^\W\d_]"
_PLAIN = re.compile(rf"{_LETTER}+")
_DISGUISED = re.compile(rf"(?=.*{_LETTER})(?:.*{_LETTER}[._\-]?[{_SIGNS}]|.*[{_SIGNS}]{_LETTER}|.*({_LETTER})\1\1|(?:{_LETTER}[._\-]){{2}})")
_EDGES = ".,;:?!\"'()[]{}<>|-_*"
_NOISE = "._-"
_ALPHABET = " abcdefghijklmnopqrstuvwxyz"
_PLACE = {c: k for k, c in enumerate(_ALPHABET)}
_SUBSTITUTED, _REPEATED, _JOINED = -1.0, -0.5, -1.0
#: One letter for all characters that can stand for each other, and nothing for separating signs.
_SHAPES = str.maketrans({**{c: x[0] for c, x in LOOKALIKES.items() if c != "*"}, "l": "i", **dict.fromkeys(_NOISE + _EDGES.replace("|", "").replace("!", "").replace("(", ""))})
_AGAIN = re.compile(r"(.)\1+")
#: Words that are written in pieces have pieces of so many letters at most.
_PIECE = 4


def shape(token: str) -> str:
    """What all disguises of a word have in common, as far as single characters go."""
    return _AGAIN.sub(r"\1", token.strip(_EDGES).translate(_SHAPES))


def _code(letter: str) -> int:
    """A letter's place in the language model's alphabet; letters beyond a-z share the last one."""
    return _PLACE.get(letter, len(_ALPHABET))


@dataclass
class SpellingModel:
    """Log-probabilities of a letter after the two before it, learned from plain words."""

    scores: np.ndarray
    known: dict[str, str] = field(default_factory=dict)

    def restore(self, token: str) -> str:
        """The most likely plain spelling of a disguised token, by Viterbi search.

        The lattice has one column per character. A character stands for
        itself, for a letter it looks like, or for nothing when it repeats the letter before it or
        is a separating sign. A space ends a word or stands for nothing. A state is the pair of last letters.
        """
        if token in self.known:
            return self.known[token]
        states: dict[tuple[str, str], tuple[float, str]] = {(" ", " "): (0.0, "")}
        for c in token:
            options = [(letter, _SUBSTITUTED) for letter in LOOKALIKES.get(c, "")] or [(c, 0.0)]
            after: dict[tuple[str, str], tuple[float, str]] = {}

            def reach(state: tuple[str, str], score: float, text: str) -> None:
                if state not in after or after[state][0] < score:
                    after[state] = (score, text)

            for (a, b), (score, text) in states.items():
                if c in _NOISE:
                    reach((a, b), score, text)
                    continue
                if c == " ":
                    reach((" ", " "), score + float(self.scores[_code(a), _code(b), 0]), text + " ")
                    reach((a, b), score + _JOINED, text)
                    continue
                for letter, cost in options:
                    step = float(self.scores[_code(a), _code(b), _code(letter)])
                    reach((b, letter), score + cost + step, text + letter)
                    if letter == b:
                        reach((a, b), score + cost + _REPEATED, text)
            states = after
        end = {s: score + float(self.scores[_code(s[0]), _code(s[1]), 0]) for s, (score, _) in states.items()}
        restored = states[max(end, key=end.get)][1]
        if len(self.known) < 100_000:
            self.known[token] = restored
        return restored


def token_words(token: str, spelling: SpellingModel) -> set[str]:
    """The words that a lower-case token can be read as: as it stands and, if disguised, restored."""
    word = token.strip(_EDGES)
    words = {word}
    if not _PLAIN.fullmatch(word) and _DISGUISED.match(token) or _DISGUISED.match(word):
        words.add(spelling.restore(token.strip(".,;:?\"'")).strip())
    return words - {""}


def spaced_words(tokens: list[str]) -> Iterator[str]:
    """What runs of three or more single characters spell.

    The first or last character may be a word of its own, so each run is also read without it.
    """
    single = [k for k, token in enumerate(tokens) if len(token) == 1]
    start = 0
    for k in range(1, len(single) + 1):
        if k == len(single) or single[k] != single[k - 1] + 1:
            if k - start >= 3:
                word = "".join(tokens[single[start] : single[k - 1] + 1])
                yield from (word, word[1:], word[:-1])
            start = k


class _Shapes(dict):
    """The shapes of short tokens, each worked out once."""

    def __missing__(self, token: str) -> str:
        self[token] = found = shape(token)
        return found


class FeatureReader:
    """The features of texts: words and their beginnings of four to six letters (written ``abcd*``).

    What a token yields is remembered for a bounded number of tokens. Tokens and runs of short ones that have the shape of
    one of the ``wanted`` words are always decoded, others only if they look disguised.
    """

    def __init__(self, spelling: SpellingModel, telling: Callable[[set[str]], T], wanted: Iterable[str] = (), remembered: int = 300_000):
        self.spelling, self.telling, self.remembered = spelling, telling, remembered
        self.known: dict[str, T] = {}
        self.wanted = {shape(word) for word in wanted} - {""}
        self.beginnings = {word[:n] for word in self.wanted for n in range(1, len(word))}
        self.pieces = _Shapes()

    def _features(self, words: set[str]) -> T:
        return self.telling(words | {f"{w[:n]}*" for w in words for n in (4, 5, 6) if len(w) > n})

    def _in_pieces(self, tokens: list[str]) -> Iterator[T]:
        """What runs of short tokens yield that together have the shape of a wanted word."""
        shapes, beginnings = self.pieces, self.beginnings
        for first in [k for k, token in enumerate(tokens) if len(token) <= _PIECE and shapes[token] in beginnings]:
            joined = shapes[tokens[first]]
            for last in range(first + 1, len(tokens)):
                if len(tokens[last]) > _PIECE:
                    break
                piece = shapes[tokens[last]]
                joined += piece[1:] if piece[:1] == joined[-1] else piece
                if joined in self.wanted:
                    run = " ".join(tokens[first : last + 1])
                    if run not in self.known:
                        self.known[run] = self._features(set(self.spelling.restore(run).split()))
                    yield self.known[run]
                if joined not in beginnings:
                    break

    def read(self, text: str | None) -> Iterator[T]:
        """``telling`` of the features of every distinct token of ``text``."""
        tokens = (text or "").lower().split()
        if len(self.known) > self.remembered:
            self.known.clear()
            self.pieces.clear()
        for token in {*tokens, *spaced_words(tokens)}:
            found = self.known.get(token)
            if found is None:
                words = token_words(token, self.spelling)
                plain = token.strip(_EDGES)
                if self.wanted and not (plain.isalpha() and not _AGAIN.search(plain)) and shape(token) in self.wanted:
                    words.add(self.spelling.restore(token.strip(".,;:?\"'")))
                found = self.known[token] = self._features(words)
            yield found
        if self.wanted:
            yield from self._in_pieces(tokens)


def fit_spelling(texts: DataFrame) -> SpellingModel:
    """Count letter triples over the plain words of all ``text``; the table has a fixed size."""
    size = len(_ALPHABET) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.full(256, size - 1)
        table[[ord(c) for c in _ALPHABET]] = range(len(_ALPHABET))
        table[[k for k in range(128) if not chr(k).isalpha()]] = 0
        totals = np.zeros(size**3, dtype=np.int64)
        for batch in batches:
            data = b"  " + b"  ".join((x or "").encode().lower() for x in batch.column(0).to_pylist()) + b"  "
            codes = table[np.frombuffer(data, dtype=np.uint8)]
            first = np.where(codes[1:-1] == 0, 0, codes[:-2])
            triples = (first * size + codes[1:-1]) * size + codes[2:]
            totals += np.bincount(triples, minlength=size**3)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size**3)), pa.array(totals)], names=["triple", "n"])

    counts = texts.select(F.col("text").cast("string")).mapInArrow(count, "triple long, n long")
    counts = counts.groupBy("triple").agg(F.sum("n").alias("n")).toPandas()
    table = np.full(size**3, 0.1)
    table[counts["triple"]] += counts["n"]
    table = table.reshape(size, size, size)
    return SpellingModel(np.log(table / table.sum(axis=2, keepdims=True)))


@dataclass
class ToxicityModel:
    """A decision list: the most telling feature of a text decides.

    ``ranks`` orders the features by how much they tell, ``shares`` says how likely
    a text is toxic in which a feature is the first of them; texts without any have the ``base`` score.
    """

    spelling: SpellingModel
    ranks: dict[str, int]
    shares: dict[int, float]
    base: float

    def reader(self) -> FeatureReader:
        """Reads the rank of each token's most telling feature."""
        none, words = len(self.ranks), [feature for feature in self.ranks if not feature.endswith("*")]
        return FeatureReader(self.spelling, lambda features: min((self.ranks.get(f, none) for f in features), default=none), words)

    def first(self, reader: FeatureReader, text: str | None) -> int:
        """The rank of the text's most telling feature."""
        return min(reader.read(text), default=len(self.ranks))


def _count_features(rows: DataFrame, spelling: SpellingModel) -> DataFrame:
    """In how many texts, and in how many toxic ones, each feature comes."""
    shared = rows.sparkSession.sparkContext.broadcast(spelling)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = FeatureReader(shared.value, tuple)
        for whole in batches:
            for at in range(0, len(whole), 1000):
                totals: dict[str, list[int]] = {}
                for toxic, text in zip(*(column.to_pylist() for column in whole.slice(at, 1000).columns)):
                    for feature in set().union(*reader.read(text)):
                        seen = totals.setdefault(feature, [0, 0])
                        seen[0] += 1
                        seen[1] += toxic
                columns = [pa.array(list(totals), pa.string()), *(pa.array([x[k] for x in totals.values()], pa.int64()) for k in (0, 1))]
                yield pa.RecordBatch.from_arrays(columns, names=["feature", "n", "n_toxic"])

    counts = rows.mapInArrow(count, "feature string, n long, n_toxic long").groupBy("feature")
    return counts.agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))


def _count_firsts(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """In how many texts, and in how many toxic ones, each feature is the most telling one."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        reader = model.reader()
        for batch in batches:
            firsts = [model.first(reader, text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([pa.array(firsts, pa.int64()), batch.column(0)], names=["first", "toxic"])

    firsts = rows.mapInArrow(count, "first long, toxic int").groupBy("first")
    return firsts.agg(F.count("*").alias("n"), F.sum("toxic").alias("n_toxic"))


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn telling words from ``text`` and ``toxic`` (0 or 1) of all labelled rows.

    A word or word beginning tells when it comes in toxic texts more often
    than chance allows among all features counted, and most texts with it are toxic. Only these
    leave the tasks; a language has few of them, however many texts there are.
    """
    spark = labelled.sparkSession
    rows = labelled.where("toxic IS NOT NULL").select(F.col("toxic").cast("int").alias("toxic"), F.col("text").cast("string"))
    path = new_run_dir(spark, "toxicity")
    rows.write.parquet(f"{path}/labelled")
    rows = spark.read.schema("toxic int, text string").parquet(f"{path}/labelled")
    spelling = fit_spelling(rows)
    _count_features(rows, spelling).write.parquet(f"{path}/features")
    counts = spark.read.schema("feature string, n long, n_toxic long").parquet(f"{path}/features")
    total = counts.agg(F.count("*"), F.sum("n"), F.sum("n_toxic")).first()
    if not total[2] or total[1] == total[2]:  # one kind of label only: nothing to tell apart
        return ToxicityModel(spelling, {}, {}, 1.0 if total[2] else 0.0)
    usual = total[2] / total[1]
    share = F.col("n_toxic") / F.col("n")
    # Chernoff's bound on seeing so large a share by chance, for all features at once.
    surprise = F.col("n_toxic") * F.log(share / usual) + F.when(
        share < 1, (F.col("n") - F.col("n_toxic")) * F.log((1 - share) / (1 - usual))
    ).otherwise(0.0)
    telling = counts.where((share > 0.5) & (surprise > float(np.log(total[0] / 0.05))))
    chosen = telling.toPandas()
    chosen["share"] = (chosen["n_toxic"] + usual) / (chosen["n"] + 1)
    chosen = chosen.sort_values(["share", "feature"], ascending=[False, True])
    model = ToxicityModel(spelling, {f: k for k, f in enumerate(chosen["feature"])}, {}, 0.0)
    firsts = _count_firsts(rows, model).toPandas()
    shares = dict(zip(firsts["first"], (firsts["n_toxic"] + usual) / (firsts["n"] + 1)))
    model.base = float(shares.pop(len(model.ranks), usual))
    model.shares = shares
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The probability that each whole text is toxic.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``score`` and ``predicted`` (1 from a score of 0.5 on). A NULL or empty text has the base score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        reader = model.reader()
        for batch in batches:
            firsts = [model.first(reader, text.as_py()) for text in batch.column(1)]
            scores = np.array([model.shares.get(k, model.base) for k in firsts], dtype=float)
            columns = [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "predicted"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(score, "doc_id long, score double, predicted int")
