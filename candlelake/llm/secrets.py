"""Find credentials and card numbers in texts.

Every text goes through one Aho-Corasick automaton of the words that introduce credentials.
Regular expressions are tried at its hits only, and values that carry a checksum must
fulfil it. Hexadecimal keys and card numbers follow no word: a look at every few bytes finds long runs of them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: All kinds of findings. Spans that begin at the same place are in this order.
KINDS = ("assign", "access", "hex", "github", "npm", "card")
_SCHEMA = "doc_id long, spans array<struct<kind:string,start:int,end:int>>"
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def has_token_checksum(token: str) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of those between the prefix's underscore and them."""
    body, given = token[token.index("_") + 1 : -6], token[-6:]
    rest, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = _BASE62[digit] + digits
    return digits == given


def has_card_checksum(number: str) -> bool:
    """Whether the digits fulfil the Luhn rule."""
    digits = [int(x) for x in reversed(number)]
    return sum(digits[::2] + [2 * x - 9 * (x > 4) for x in digits[1::2]]) % 10 == 0


class _Rule:
    """An expression that is tried where one of its keywords begins; ``accept`` judges what it matched."""

    def __init__(self, kind: str, keywords: list[str], expression: str, accept: Callable[[re.Match], bool]):
        self.kind, self.keywords, self.accept = kind, keywords, accept
        self.match = re.compile(expression).match


_RULES = [
    _Rule(
        "assign",
        ["password", "passwd", "secret", "token", "apikey", "api_key"],
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[1]) >= 8,
    ),
    _Rule("access", ["akia"], r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    _Rule(
        "github",
        ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"],
        r"(?<![A-Za-z0-9_])gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9_])",
        lambda m: has_token_checksum(m[0]),
    ),
    _Rule("npm", ["npm_"], r"(?<![A-Za-z0-9_])npm_[A-Za-z0-9]{36}(?![A-Za-z0-9_])", lambda m: has_token_checksum(m[0])),
]


class _Runs:
    """Long runs of a few kinds of characters, found by looking at every few bytes first."""

    def __init__(self, kind: str, characters: str, least: int, expression: str, accept: Callable[[str], bool]):
        self.kind, self.characters, self.accept = kind, characters, accept
        self.inside = np.isin(np.arange(256), list(characters.encode()))
        self.step = least // 4  # so a run of the least length covers four looks in a row
        self.run, self.match = re.compile(f"[{characters}]+").match, re.compile(expression).match

    def find(self, text: str, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        looks = self.inside[codes[:: self.step]]
        ends = 0
        for look in np.flatnonzero(looks[:-3] & looks[1:-2] & looks[2:-1] & looks[3:]).tolist():
            start = look * self.step
            if start < ends:
                continue
            while start and text[start - 1] in self.characters:
                start -= 1
            ends = self.run(text, start).end()
            found = self.match(text, start)
            if found and self.accept(found[0]):
                yield start, found.end()


_RUNS = [
    _Runs("hex", "0123456789abcdef", 32, "[0-9a-f]{32,}", lambda x: True),
    _Runs("card", "0123456789", 13, "(?<![A-Za-z0-9])[2-6][0-9]{12,18}(?![A-Za-z0-9])", has_card_checksum),
]


class SecretFinder:
    """The findings in one text at a time."""

    def __init__(self):
        self.keywords = ahocorasick.Automaton()
        for rule in _RULES:
            for word in rule.keywords:
                self.keywords.add_word(word, (len(word), rule))
        self.keywords.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, str]]:
        """``start``, ``end`` (exclusive, in characters) and kind of every finding, in order."""
        found, ends = [], {}
        lower = text.encode().lower().decode()  # of bytes, this lower-cases ASCII letters only and keeps all places
        for last, (size, rule) in self.keywords.iter(lower):
            start = last + 1 - size
            if start < ends.get(rule.kind, 0):
                continue
            match = rule.match(text, start)
            if match:
                ends[rule.kind] = match.end()
                if rule.accept(match):
                    found.append((start, match.end(), rule.kind))
        codes = np.frombuffer(text.encode("latin-1", "replace"), dtype=np.uint8)  # one byte a character
        for runs in _RUNS:
            found += [(start, end, runs.kind) for start, end in runs.find(text, codes)]
        return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Every credential and card number in whole texts.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: ``doc_id`` and
    ``spans`` of ``kind``, ``start`` and ``end`` (exclusive, in characters), ordered by ``start``, then kind as in ``KINDS``:

    - ``assign``: a value of eight characters or more that is assigned to a name such as ``password`` or ``api_key``;
      the span begins with the name
    - ``access``: ``AKIA`` and capitals or digits, 16 characters or more
    - ``hex``: 32 or more lower-case hexadecimal digits
    - ``github`` and ``npm``: access tokens whose checksum is right
    - ``card``: payment card numbers whose check digit is right

    Findings of one kind never overlap; those of different kinds can. A NULL or empty text has none. Rows that repeat a
    ``doc_id``, or have none, are handled each on its own.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SecretFinder()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = []
            for text in batch.column(1):
                found = finder.find(text.as_py() or "")
                spans.append([{"kind": name, "start": start, "end": end} for start, end, name in found])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, _SCHEMA)
