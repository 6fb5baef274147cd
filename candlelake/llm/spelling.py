"""Group the spelling variants of a corpus' words: frequent forms with the rare ones that differ by one letter.

Two words that differ by one letter agree in one of their halves. A search therefore matches one half exactly
and allows the error while it extends the match across the other half. Words and their mirror images are
indexed alike, so both halves can come first. The index is an FM index of the vocabulary, each word between
delimiters: a match is an interval of suffix ranks, and each further letter narrows the intervals of all searches at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.session import new_run_dir

_VOCABULARY = "word string, n long"
_PAIRS = "word string, n long, near string, near_n long"
_SEARCHES = "block int, key string, n long, indexed boolean"
#: Letters are A-Z, a-z and U+00C0 to U+00FF, all of which have one byte in Latin-1. Others count as spaces.
TO_WORDS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0xC0 else 0x20 for b in range(256))
_CHUNK = 1 << 22


def words_of(text: str) -> list[bytes]:
    """The runs of letters of a text in Latin-1, with A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(TO_WORDS).split()


def count_words(docs: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """How often each word comes in all texts together: ``word`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            long = [(word.decode("latin-1"), n) for word, n in counts.items() if len(word) >= least_letters]
            counts.clear()
            words, numbers = zip(*long) if long else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(numbers, pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                whole = text.as_py() or ""
                at = 0
                while at < len(whole):  # long texts in pieces that end between words
                    end = at + _CHUNK
                    while end < len(whole) and not whole[end].isspace():
                        end += 1
                    counts.update(words_of(whole[at:end]))
                    at = end
                if len(counts) > 1_000_000:
                    yield flush()
        yield flush()

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, _VOCABULARY)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class WordIndex:
    """An FM index of distinct words that is searched from their first letters on.

    The indexed text holds the words back to front, so a step of backward search appends a letter to
    the match. ``steps`` has, for each letter and place in the transformed text, the letter's number and that place as one
    number, sorted: where a pair would stand in it is the suffix rank that the step leads to.
    """

    def __init__(self, words: list[str]):
        mirrored = sorted((word[::-1], k) for k, word in enumerate(words))
        self.order = np.array([k for _, k in mirrored])
        text = "\0" + "\0".join([word for word, _ in mirrored]) + "\0"
        codes = np.frombuffer(text.encode("latin-1"), dtype=np.uint8).astype(np.int64)
        self.size = len(codes)
        self.letters = codes[_suffix_order(codes) - 1]  # the last letter comes before the first suffix
        self.steps = np.sort(self.letters * self.size + np.arange(self.size))

    def narrow(self, letters: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more letter each."""
        return np.searchsorted(self.steps, letters * self.size + low), np.searchsorted(self.steps, letters * self.size + high)

    def _next_letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All letters that can follow in each interval: the interval's number and the letter, once each."""
        sizes = high - low
        owners = np.repeat(np.arange(len(low)), sizes)
        places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[owners]
        return np.divmod(np.unique(owners * 256 + self.letters[places]), 256)

    def search(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Indexed words that arise from ``words`` by one error behind their first half.

        The error is a replaced letter or one left out. One letter more is found from the other
        word's side. Returns numbers of ``words`` and of the indexed words.
        """
        words, numbers = zip(*sorted((word, k) for k, word in enumerate(words)))  # neighbours share intervals
        sizes = np.array([len(word) for word in words])
        begins = np.cumsum(sizes + 1) - sizes - 1
        codes = np.frombuffer(("\0".join(words) + "\0").encode("latin-1"), dtype=np.uint8).astype(np.int64)
        halves = sizes // 2

        exact = np.arange(len(words))
        low, high = self.narrow(np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64), np.full(1, self.size))
        low, high = np.repeat(low, len(words)), np.repeat(high, len(words))
        wrong, wrong_low, wrong_high = (np.zeros(0, dtype=np.int64) for _ in range(3))
        found = []
        for at in range(sizes.max() + 1):
            letters = codes[begins[wrong] + at]  # at a word's end, this is the delimiter
            ended = letters == 0
            wrong_low, wrong_high = self.narrow(letters, wrong_low, wrong_high)
            alive = wrong_low < wrong_high
            found.append((wrong[alive & ended], wrong_low[alive & ended]))
            alive &= ~ended

            going = sizes[exact] > at
            exact, low, high = exact[going], low[going], high[going]
            letters = codes[begins[exact] + at]
            late = np.flatnonzero(halves[exact] <= at)
            # Of equal letters in a row, only the last is left out.
            out = late[codes[begins[exact[late]] + at + 1] != letters[late]]
            new = late[:0]
            new_letters = letters[:0]
            if len(late):
                differs = np.append(True, (np.diff(low[late]) != 0) | (np.diff(high[late]) != 0))
                firsts = late[differs]
                group, following = self._next_letters(low[firsts], high[firsts])
                counts, starts = np.bincount(group, minlength=len(firsts)), np.searchsorted(group, np.arange(len(firsts)))
                own = np.cumsum(differs) - 1
                new = np.repeat(late, counts[own])
                inner = np.arange(len(new)) - np.repeat(np.cumsum(counts[own]) - counts[own], counts[own])
                new_letters = following[np.repeat(starts[own], counts[own]) + inner]
                other = (new_letters != letters[new]) & (new_letters != 0)
                new, new_letters = new[other], new_letters[other]
            new_low, new_high = self.narrow(new_letters, low[new], high[new])
            wrong = np.concatenate([wrong[alive], exact[out], exact[new]])
            wrong_low = np.concatenate([wrong_low[alive], low[out], new_low])
            wrong_high = np.concatenate([wrong_high[alive], high[out], new_high])
            low, high = self.narrow(letters, low, high)
        asked, ranks = (np.concatenate(x) for x in zip(*found))
        # A suffix that begins with a delimiter ranks by the word behind it; the text's last delimiter has none and ranks first.
        return np.array(numbers)[asked], self.order[ranks - 1]


def _suffix_order(codes: np.ndarray) -> np.ndarray:
    """The places of a text's suffixes in sorted order, by doubling the length that is compared."""
    ranks, width = codes + 1, 1
    while True:
        behind = np.zeros_like(ranks)
        behind[:-width] = ranks[width:]
        pairs = ranks * (len(codes) + 257) + behind
        order = np.argsort(pairs, kind="stable")
        ranks[order] = np.cumsum(np.append(True, np.diff(pairs[order]) != 0))
        if ranks[order[-1]] == len(codes):
            return order
        width *= 2


def _near_in_blocks(keyed: DataFrame, block_words: int, path: str) -> DataFrame:
    """Pairs of ``key`` that agree in the first half of the longer one: ``key``, ``n``, ``near`` and ``near_n``.

    The keys are sorted into blocks, each of which has its own index. A key is searched in all blocks
    that can hold words with its first half; nearly always, this is its own block alone.
    """
    spark = keyed.sparkSession
    blocks = keyed.count() // block_words + 1
    keyed.repartitionByRange(blocks, "key").select(F.spark_partition_id().alias("block"), "key", "n").write.parquet(path)
    keyed = spark.read.schema("block int, key string, n long").parquet(path)
    firsts = dict(keyed.groupBy("block").agg(F.min("key")).collect())  # one row per block
    numbers, firsts = list(firsts), np.array(list(firsts.values()), dtype=object)
    order = np.argsort(firsts)
    numbers, firsts = [numbers[k] for k in order], firsts[order]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block, key, n in zip(*(column.to_pylist() for column in batch.columns)):
                rows.append((block, key, n, True))
                half = key[: len(key) // 2]
                begin = max(0, int(np.searchsorted(firsts, half, side="right")) - 1)
                end = int(np.searchsorted(firsts, half + "Ā", side="left"))
                rows += [(numbers[k], key, n, False) for k in range(begin, end)]
            if rows:
                kinds = (pa.int32(), pa.string(), pa.int64(), pa.bool_())
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "key", "n", "indexed"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks come one after the other, each with its indexed words first."""
        block, words, counts, index = None, [], [], None
        parts = (
            (number, indexed, list(rows))
            for batch in batches
            for (number, indexed), rows in groupby(zip(*(column.to_pylist() for column in batch.columns)), key=lambda x: (x[0], x[3]))
        )
        for number, indexed, rows in parts:
            if number != block:
                block, words, counts, index = number, [], [], None
            if indexed:
                words += [x[1] for x in rows]
                counts += [x[2] for x in rows]
                continue
            index = index or WordIndex(words)
            asked, near = (x.tolist() for x in index.search([x[1] for x in rows]))
            columns = [[rows[k][1] for k in asked], [rows[k][2] for k in asked], [words[k] for k in near], [counts[k] for k in near]]
            kinds = (pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names=["word", "n", "near", "near_n"])

    dealt = keyed.mapInArrow(route, _SEARCHES).repartition(blocks, "block").sortWithinPartitions("block", F.desc("indexed"), "key")
    return dealt.mapInArrow(search, _PAIRS)


def near_words(vocabulary: DataFrame, block_words: int, path: str) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, from both sides: ``word``, ``n``, ``near``, ``near_n``."""
    ahead = _near_in_blocks(vocabulary.select(F.col("word").alias("key"), "n"), block_words, f"{path}/ahead")
    back = _near_in_blocks(vocabulary.select(F.reverse("word").alias("key"), "n"), block_words, f"{path}/back")
    found = ahead.unionByName(back.withColumns({"word": F.reverse("word"), "near": F.reverse("near")}))
    sides = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return found.select(F.explode(sides).alias("side")).select("side.*").distinct()


def _follow(forms: DataFrame, path: str) -> DataFrame:
    """The last form that each word leads to: ``word`` and ``root``. Every round doubles the steps taken."""
    spark, number = forms.sparkSession, 0
    now = forms.select("word", F.col("form").alias("root"))
    while True:
        now.write.parquet(f"{path}/{number}")
        now = spark.read.schema("word string, root string").parquet(f"{path}/{number}")
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if now.join(onward, "root", "left_semi").isEmpty():
            return now
        now, number = now.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), number + 1


def spelling_variants(
    docs: DataFrame, least_letters: int = 5, least_count: int = 3, least_ratio: int = 2, block_words: int = 100_000
) -> DataFrame:
    """Every frequent word of a corpus with the more frequent spelling that it is likely a variant of.

    Needs ``text``; other columns are ignored. Words are runs of A-Z, a-z and U+00C0 to U+00FF with A-Z in lower case, of
    ``least_letters`` or more, that come ``least_count`` times or more in all texts. Words that differ by one inserted, deleted or replaced letter
    are near. A word's ``form`` is its most frequent near word (of equals, the first in code-point order), if
    that comes at least ``least_ratio`` (2 or more) times as often. Returns one row per word: ``word``, ``form``, ``root`` (where the forms lead
    to; the word itself if it has none), ``n``, ``n_near`` (near words) and ``form_n``. NULL and empty texts have no words,
    and repeated rows count as often as they come.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "spelling")
    count_words(docs, least_letters, least_count).write.parquet(f"{path}/words")
    vocabulary = spark.read.schema(_VOCABULARY).parquet(f"{path}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(vocabulary, block_words, path).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= least_ratio * F.col("n")
    near = near.select("word", "n_near", F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"))
    near.write.parquet(f"{path}/near")
    near = spark.read.schema("word string, n_near long, form string, form_n long").parquet(f"{path}/near")
    roots = _follow(near.where("form IS NOT NULL"), f"{path}/roots")
    return vocabulary.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
