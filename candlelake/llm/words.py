"""Words and shingles of whole text columns as 64-bit hashes, computed batch-wise.

A batch of texts is handled as one byte buffer: word limits come from a byte
table, word hashes from polynomial prefix sums. Two different words share a
hash with a probability of about 2^-64, so sets of hashes stand for sets of
words or shingles.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
#: Words are hashed in runs of about this many bytes, which bounds the working memory.
_RUN = 1 << 20


def byte_table(is_word_byte) -> np.ndarray:
    """Which of the 256 byte values belong to words."""
    return np.array([bool(is_word_byte(b)) for b in range(256)])


#: Everything but ASCII white space.
VISIBLE = byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Digits, lower-case ASCII letters and all bytes of non-ASCII characters.
ALPHANUMERIC = byte_table(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)

_powers = np.cumprod(np.full(_RUN * 2, _BASE, dtype=np.uint64))
_inverses = np.cumprod(np.full(_RUN * 2, _BASE_INVERSE, dtype=np.uint64))
_byte_codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The texts' UTF-8 bytes in one buffer and the n + 1 offsets in it; NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return b"", np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (data.to_pybytes() if data else b"")[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """The words of a batch of texts, in order.

    ``limits[i]:limits[i + 1]`` are the words of text ``i``; ``starts`` and
    ``ends`` are their places in ``data``, the lower-cased bytes.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    limits: np.ndarray


def _hash_run(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words at ``starts:ends`` of one run of byte codes."""
    size = len(codes)
    if size > len(_powers):  # a single word longer than two runs
        powers = np.cumprod(np.full(size, _BASE, dtype=np.uint64))
        inverses = np.cumprod(np.full(size, _BASE_INVERSE, dtype=np.uint64))
    else:
        powers, inverses = _powers[:size], _inverses
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(codes * powers, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def find_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Lower-case A-Z and take the maximal runs of ``word_bytes`` of every text."""
    raw, offsets = utf8_buffer(texts)
    data = raw.lower()  # of bytes, this lower-cases ASCII letters only
    if not data:
        none = np.zeros(0, dtype=np.int64)
        return Words(data, none, none, np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64))
    codes = np.frombuffer(data, dtype=np.uint8)
    inside = word_bytes[codes]
    full = offsets[:-1][offsets[:-1] < offsets[1:]]  # first bytes of the texts that have any
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    before[full] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1] = False
    after[:-1] = inside[1:]
    after[full[1:] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + _RUN, side="right")))
        first, last = starts[at], ends[stop - 1]
        hashes[at:stop] = _hash_run(_byte_codes[codes[first:last]], starts[at:stop] - first, ends[at:stop] - first)
        at = stop
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` consecutive words that begin at each place (the last n - 1 places have none)."""
    count = max(0, len(hashes) - n + 1)
    out = np.full(count, n, dtype=np.uint64)
    for k in range(n):
        out = mix(out + hashes[k : k + count])
    return out


def shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``n``-word shingles.

    A text with fewer words, but not none, has its whole word sequence as its
    one shingle; a text without words has the empty set.
    """
    grams = gram_hashes(words.hashes, n)
    out = []
    for first, last in zip(words.limits[:-1].tolist(), words.limits[1:].tolist()):
        if last - first >= n:
            out.append(np.unique(grams[first : last - n + 1]))
        elif last > first:
            out.append(gram_hashes(words.hashes[first:last], last - first))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
