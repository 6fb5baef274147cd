"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from candlelake.llm import spelling


def _differ_by_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def _expected(texts):
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {word: n for word, n in runs.items() if len(word) >= 5 and n >= 3}
    near = {word: [x for x in words if _differ_by_one(word, x)] for word in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        forms[word] = best if best and words[best] >= 2 * words[word] else None
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        yield word, forms[word], root, n, len(near[word]), forms[word] and words[forms[word]]


@pytest.mark.parametrize("letters, block_words", [("abé", 1 << 20), ("ab", 5), ("abcdefÿ×", 40)])
def test_variants_equal_a_comparison_of_all_pairs(spark, letters, block_words):
    draw = random.Random(letters)
    bases = ["".join(draw.choice(letters) for _ in range(draw.randrange(4, 9))) for _ in range(60)]
    words = []
    for base in bases:
        for k in range(4):
            at = draw.randrange(len(base))
            base = draw.choice([base[:at] + base[at + 1 :], base[:at] + draw.choice(letters) + base[at:], base[:at] + draw.choice(letters) + base[at + 1 :], base])
            words += [draw.choice([base, base.upper()])] * draw.choice([2, 3, 5, 12, 40])
    draw.shuffle(words)
    texts = [draw.choice([" ", "-", "1", "ſ", "\n"]).join(words[k : k + 50]) for k in range(0, len(words), 50)]
    texts += [None, "", "aaaaaaaaaa " * 3, "aaaaaaaaaaa " * 7, "ab" * 3000 + " " + "ab" * 2999 + "a", "12 !?"] + ["ab" * 3000] * 3 + ["ab" * 3000 + "b"] * 3
    docs = spark.createDataFrame([(k, text, "x", 1) for k, text in enumerate(texts)], "doc_id long, text string, word string, n long")
    found = sorted(tuple(r) for r in spelling.spelling_variants(docs, block_words=block_words).collect())
    assert found == sorted(_expected(texts))


def test_texts_without_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("one two",)], "text string")
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.where("false")).count() == 0
