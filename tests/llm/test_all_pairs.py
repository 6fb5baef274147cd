"""Duplicates and benchmark passages against comparisons of everything with everything. All texts are made up."""

from __future__ import annotations

import random
import re

from candlelake.llm import decontamination, exact_dedup, near_dedup

SCHEMA = "doc_id long, text string, id string, component long"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _texts(draw):
    """Chains of texts that differ a little more from step to step, some repeated in capitals, and odd ones."""
    texts = [None, "", " \t\n", "one two", "ONE  two", "É é"]
    for _ in range(12):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.randrange(3, 90))]
        for _ in range(6):
            texts.append(draw.choice([" ", "\n"]).join(words))
            if draw.random() < 0.3:
                texts.append(texts[-1].upper())
            for _ in range(draw.randrange(3)):
                words[draw.randrange(len(words))] = f"new{draw.randrange(99)}"
    draw.shuffle(texts)
    return texts


def test_duplicates(spark):
    texts = _texts(random.Random(21))
    docs = spark.createDataFrame([(k, text, "x", 1) for k, text in enumerate(texts)], SCHEMA).repartition(5)
    want = {}
    for k, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if _lower(other) == _lower(text)]
        want[k] = (max(same), len(same), k == max(same))
    found = exact_dedup.exact_duplicates(docs).collect()
    assert len(found) == len(texts) and {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == want

    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        sets.append({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(texts)))
    for k, a in enumerate(sets):
        for j, b in enumerate(sets[:k]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[j], group[k]))
                group = [low if x == high else x for x in group]
    found = near_dedup.near_duplicates(docs, shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(s), group[k]) for k, s in enumerate(sets)}


def test_benchmark_passages(spark):
    draw = random.Random(22)
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
    items = [" ".join(f"w{draw.randrange(60)}" for _ in range(draw.choice([1, 4, 10, 25]))) for _ in range(25)] + [None, "", "!?"]
    texts = [None, "", "..."]
    for _ in range(60):
        parts = [" ".join(f"w{draw.randrange(60)}" for _ in range(draw.randrange(9)))]
        for _ in range(draw.randrange(3)):
            words = split(draw.choice(items)) or ["x"]
            begin = draw.randrange(len(words))
            parts += [draw.choice([" ", ", ", "-"]).join(words[begin // 2 :]).upper(), "other words"]
        texts.append(" ".join(parts))
    windows = [{tuple(w[k : k + 10]) for k in range(max(1, len(w) - 9))} if w else set() for w in map(split, items)]
    want = {}
    for k, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for number, item in enumerate(windows):
            for window in item:
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at : at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(number)
        want[k] = (len(words), len(hit), len(found))
    docs = spark.createDataFrame([(k, text, "x", 1) for k, text in enumerate(texts)], SCHEMA)
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = decontamination.contamination(docs, bench).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in rows} == want
