"""Dataset manifests against trees that are built whole in memory."""

from __future__ import annotations

import hashlib
import random

import pytest

from candlelake.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, arrived long, tree string, part long"


def _hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _leaf(*fields):
    return _hash(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields))


def _tree(level, arity):
    """The top of a tree and each leaf's siblings on its way there."""
    places, proofs = list(range(len(level))), [[] for _ in level]
    while len(level) > 1:
        for k, at in enumerate(places):
            run = range(at - at % arity, min(len(level), at - at % arity + arity))
            proofs[k] += [level[j] for j in run if j != at]
            places[k] = at // arity
        level = [_hash(*level[k : k + arity]) for k in range(0, len(level), arity)]
    return level[0], proofs


def _expected(rows, arity):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, _leaf(*row[:5]), row))
    order = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    built = {lang: _tree([leaf for *_, leaf, _ in sorted(trees[lang], key=lambda x: x[:3])], arity) for lang in order}
    root, above = _tree([built[lang][0] for lang in order], arity)
    for lang, way in zip(order, above):
        subroot, proofs = built[lang]
        for (_, _, leaf, row), proof in zip(sorted(trees[lang], key=lambda x: x[:3]), proofs):
            yield row[0] or -1, leaf, subroot, root, _hash(*proof, *way), row[3] == row[5]


@pytest.mark.parametrize("arity, part_leaves, languages", [(2, 7, 3), (2, 1 << 15, 3), (3, 10, 5), (2, 40, 1), (16, 50, 40)])
def test_proofs_equal_those_of_whole_trees(spark, arity, part_leaves, languages):
    draw = random.Random(languages)
    names = [None, "en", "é", "de", "Z", *(f"l{k}" for k in range(35))][-languages:] if languages > 5 else [None, "en", "é", "de", "Z"][:languages]
    rows = []
    for k in range(150):
        lang = names[0] if k % 3 else draw.choice(names)  # two thirds are in one language
        n_chars = draw.choice([k, None])
        arrived = n_chars if k % 5 or n_chars is None else n_chars + 1
        rows.append((k * 7 % 150 or None, draw.choice(["s", None]), lang, n_chars, draw.choice([None, "", "tëxt " * k]), arrived, "x", 1))
    rows += rows[:3]  # repeated rows
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = merkle.prove_documents(docs, {"n_chars": "arrived"}, arity, part_leaves).collect()
    assert sorted((r.doc_id or -1, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found) == sorted(_expected(rows, arity))
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_tall_trees_grow_in_several_passes(spark, tmp_path):
    digests = [_hash(str(k)) for k in range(77)]
    leaves = spark.createDataFrame([("t", 0, k, 77, x) for k, x in enumerate(digests)], merkle._NODES)
    tops = merkle._grow(leaves, 2, str(tmp_path / "nodes"), levels=2).where("width = 1").collect()
    assert [(r.level, r.digest) for r in tops] == [(7, _tree(digests, 2)[0])]


def test_lone_documents_and_empty_tables(spark):
    docs = spark.createDataFrame([(5, "s", "en", 3, "abc", 3, "x", 1)], SCHEMA)
    [row] = merkle.prove_documents(docs).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root == _leaf(5, "s", "en", 3, "abc")
    assert row.proof_sha256 == _hash("") and row.verified
    assert merkle.prove_documents(docs.where("false")).count() == 0
