"""Corpus operators on small tables, against brute force, exact round trips and defined odd cases.

All texts are made up for the tests, the insults and the disguised words included.
"""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from candlelake.llm import (
    decontamination,
    exact_dedup,
    language,
    line_dedup,
    lm_scoring,
    near_dedup,
    packing,
    quotations,
    similarity,
    token_store,
    toxicity,
)
from candlelake.llm.components import connected_components
from candlelake.llm.range_coder import compress, decompress
from candlelake.llm.similarity import band_keys, cut_keys, hash_minima, pack_buckets, shared_in_cells
from candlelake.llm.tokens import TextEncoder, read_tokenizer

SCHEMA = "doc_id long, text string, id string, component long"


def _docs(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(k, text, "x", 1) for k, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


def _words(seed, n):
    draw = random.Random(seed)
    return [f"w{draw.randrange(10_000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    base = _words(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    texts = [" ".join(base), " ".join(near), " ".join(base).upper(), None, "", " \n ", "one two", "one  two", " ".join(_words(2, 30_000))]
    return _docs(spark, [*enumerate(texts), (None, "no id"), (6, "one two")])


def test_exact_duplicates_keep_the_largest_id(odd_docs):
    rows = {(r.doc_id, r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(odd_docs).collect()}
    assert {(0, 2, 2), (2, 2, 2), (3, 4, 2), (4, 4, 2), (6, 6, 2), (None, None, 1)} <= rows
    kept = [r.doc_id for r in exact_dedup.drop_exact_duplicates(odd_docs).collect()]
    assert sorted(k for k in kept if k is not None) == [1, 2, 4, 5, 6, 7, 8] and None in kept


def test_cuckoo_index_grows_and_deletes():
    index = exact_dedup.CuckooIndex(buckets=2)
    digests = [random.Random(k).randbytes(32) for k in range(3000)]
    for k, digest in enumerate(digests):
        index.insert(digest, k, 1)
    assert all(index.get(d) == (d, k, 1) for k, d in enumerate(digests))
    assert index.delete(digests[0]) and index.get(digests[0]) is None and not index.delete(digests[0])


def test_near_duplicates_group_and_leave_empty_texts_alone(odd_docs):
    rows = {r.doc_id: r for r in near_dedup.near_duplicates(odd_docs, shingle_words=4).collect()}
    assert rows[1].component_id == rows[2].component_id == 0 and not rows[1].kept
    assert rows[7].component_id == 6  # white space does not count
    assert all(rows[k].kept and rows[k].n_shingles == 0 for k in (3, 4, 5))
    assert rows[None].kept and rows[None].component_id is None


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (5, 5)], "u long, v long")
    found = {r.id: r.component for r in connected_components(edges).collect()}
    assert found == {**{k: 0 for k in range(1, 61)}, 101: 100}


def test_contamination_counts_words_inside_windows(spark):
    item = _words(3, 15)
    docs = _docs(spark, [(1, "a b " + ", ".join(item).upper() + " c"), (2, " ".join(item[:9])), (3, None), (4, "x short ITEM y")])
    bench = spark.createDataFrame([(7, " ".join(item)), (8, "short item"), (9, None), (None, "a b")], "item_id long, text string")
    for part_bytes in (1 << 24, 5):
        rows = {r.doc_id: r for r in decontamination.contamination(docs, bench, part_bytes=part_bytes).collect()}
        assert [(rows[k].n_words, rows[k].n_hit, rows[k].n_items) for k in (1, 2, 3, 4)] == [(18, 15, 1), (9, 0, 0), (0, 0, 0), (4, 2, 1)]
    cut = {r.doc_id: r.text for r in decontamination.remove_contaminated_spans(docs, bench).collect()}
    assert cut[1] == "a b c" and cut[4] == "x y" and cut[3] is None
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()} == {2, 3}


@pytest.mark.parametrize("part_bytes", [1 << 24, 5])
def test_contamination_keeps_rows_that_share_an_id(spark, part_bytes):
    docs = _docs(spark, [(1, "a short item"), (1, "other words"), (None, "the long item here"), (None, "x")])
    bench = spark.createDataFrame([(7, "short item"), (8, "long item")], "item_id long, text string")
    rows = decontamination.contamination(docs, bench, part_bytes=part_bytes).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in rows) == [(0, 1, 0), (0, 4, 2), (1, 2, 0), (1, 3, 2)]


def test_lines_are_dropped_after_their_first_occurrence(spark):
    line = "the quick brown fox jumps over the lazy dog and runs far away into the green forest"
    docs = _docs(spark, [(1, f"{line}\n\nfirst of its own"), (2, f"{line.upper()}\n{line}s\nsecond words here"), (3, None), (4, "")])
    rows = {r.doc_id: r for r in line_dedup.dedup_lines(docs).collect()}
    assert rows[1].text == f"{line}\n\nfirst of its own" and rows[2].text == "second words here"
    assert rows[2].n_dropped == 2 and rows[3].text is None and rows[4].text == ""


def test_short_lines_with_an_inner_change_are_near_copies(spark):
    lines = ["subscribe to our weekly newsletter for more updates", "read the full story on page seven", "all rights reserved by the authors of this site"]
    changed = [line[:20] + "#" + line[21:] for line in lines]
    docs = _docs(spark, [(1, "\n".join(lines)), (2, "\n".join([*changed, "subscribe to the paper or leave"]))])
    rows = {r.doc_id: r for r in line_dedup.dedup_lines(docs).collect()}
    assert rows[1].n_dropped == 0 and rows[2].text == "subscribe to the paper or leave"


def test_similar_lines_share_a_bucket():
    pairs, shared, own = 20_000, 32, 4  # 32 of 40 elements in common: similarity 0.8
    draw = np.random.default_rng(8).integers(0, 1 << 32, (pairs, shared + 2 * own), dtype=np.uint32)
    limits = np.arange(pairs + 1) * (shared + own)
    sides = [draw[:, : shared + own], np.hstack([draw[:, :shared], draw[:, shared + own :]])]
    a, b = (band_keys(hash_minima(x.ravel(), limits, line_dedup._BANDS * line_dedup._ROWS), line_dedup._ROWS) for x in sides)
    assert (a == b).any(axis=1).all()


def test_shared_buckets_are_found_within_and_across_batches(spark):
    """Buckets are shared by chance, one by half of all items, and some items come in several batches."""
    draw, cells = np.random.default_rng(3), 8
    known = draw.integers(-(1 << 63), 1 << 63, 3_000, dtype=np.int64)
    keys = draw.choice(known, (2_000, 4))
    keys[::2, 0] = known[0]
    ids = draw.permutation(np.arange(-1_000, 1_000))
    batches = [draw.choice(2_000, 700, replace=False) for _ in range(4)]
    packed = [row for some in batches for row in pack_buckets(keys[some], ids[some], cells).to_pylist()]
    found = shared_in_cells(spark.createDataFrame([(x["place"], x["data"]) for x in packed], "place long, data binary"))
    buckets = {}
    for k in np.unique(np.concatenate(batches)):
        for key in cut_keys(keys[k], cells):
            buckets.setdefault(int(key), set()).add(int(ids[k]))
    # An item with the same key twice counts as shared where it stands alone, which does no harm.
    expected = {(key, x) for key, members in buckets.items() if len(members) > 1 for x in members}
    rows = [(r.key, r.id) for r in found.collect()]
    assert len(rows) == len(set(rows)) and expected <= set(rows)
    assert all(len(set(cut_keys(keys[ids == x][0], cells))) < 4 for _, x in set(rows) - expected)


@pytest.mark.parametrize("size", [0, 1, 700, 20_000])
def test_range_coder_round_trip_and_damage(size):
    ids = np.random.default_rng(size).zipf(1.3, size).clip(0, 50_000).astype("<u4")
    frame = compress(ids, 50_257)
    assert np.array_equal(decompress(frame), ids)
    for place in (20, 1) if size else ():
        broken = bytearray(frame)
        broken[-place] ^= 0xFF
        with pytest.raises(ValueError):
            decompress(bytes(broken))


@pytest.mark.parametrize("distinct", [1, 2, 256, 257, 524_288])
def test_range_coder_takes_any_number_of_distinct_ids(distinct):
    ids = np.random.default_rng(distinct).integers(0, distinct, 3000, dtype=np.uint32)
    assert np.array_equal(decompress(compress(ids, distinct)), ids)
    with pytest.raises(ValueError):
        compress(np.array([distinct]), distinct)


def test_encoder_matches_the_whole_text_encoding():
    encoder = TextEncoder(read_tokenizer())
    draw = random.Random(4)
    for _ in range(300):
        text = "".join(draw.choice([" ", "  ", "\n", "a", "bc", "'s", "é", "12", ".", "日本", "\x1c", " ", "<|endoftext|>"]) for _ in range(40))
        assert encoder.encode(text) == encoder._whole(text), repr(text)


def test_token_store_and_packing_hold_all_ids(spark, odd_docs, tmp_path):
    docs = odd_docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    encoder = TextEncoder(read_tokenizer())
    want = {r.doc_id: encoder.encode(r.text) + bytes(4) for r in docs.collect()}
    token_store.write_tokens(docs, str(tmp_path / "tokens"), segment_ids=500)
    at = 0
    sums = {r.doc_id: r for r in token_store.read_checksums(spark, str(tmp_path / "tokens")).collect()}
    ids = {r.doc_id: r.ids for r in token_store.read_tokens(spark, str(tmp_path / "tokens")).collect()}
    for k in sorted(want):
        assert (sums[k].start, sums[k].n_tokens, sums[k].ids_crc32) == (at, len(want[k]) // 4, zlib.crc32(want[k]))
        assert np.array(ids[k], dtype="<u4").tobytes() == want[k]
        at += len(want[k]) // 4
    sequences: dict[int, list] = {}
    for r in packing.pack_documents(docs, capacity=512).collect():
        assert zlib.crc32(want[r.doc_id][4 * r.start : 4 * (r.start + r.length)]) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 512
    assert len(sequences) <= at / 512 + 2


def test_language_mixtures(spark):
    english, german = "the house and the garden with the tree ", "das Haus und der Garten mit dem Baum "
    labelled = spark.createDataFrame([("en", english * 20), ("de", german * 20), (None, "x"), ("en", None)], "lang string, text string")
    docs = _docs(spark, [(1, english), (2, german * 2), (3, english * 3 + german), (4, "12 !?"), (5, None)])
    rows = {r.doc_id: r for r in language.identify_languages(docs, language.fit_languages(labelled)).collect()}
    assert [rows[k].lang_pred for k in range(1, 6)] == ["en", "de", "en", "und", "und"]
    assert set(rows[3].languages) == {"en", "de"} and 0.6 < rows[3].score < 0.9


def test_numerals_are_no_letters(spark):
    model = language.fit_languages(spark.createDataFrame([("de", "das Haus " * 9)], "lang string, text string"))
    rows = language.identify_languages(_docs(spark, enumerate(["²", "½ ③", "Ⅷ", "ß"])), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["und", "und", "und", "de"]


def test_filters_judge_rows_and_not_ids(spark):
    unique, copy = " ".join(_words(11, 40)), " ".join(_words(12, 40))
    docs = _docs(spark, [(1, copy), (1, unique), (2, copy), (None, "12 !?"), (None, "words without an id"), (1, "34")])
    texts = lambda kept: sorted(r.text for r in kept.collect())
    assert texts(exact_dedup.drop_exact_duplicates(docs)) == sorted([copy, unique, "12 !?", "words without an id", "34"])
    changed = _docs(spark, [(1, copy), (1, unique), (2, copy + " more"), (None, copy + " other")])
    left = texts(near_dedup.drop_near_duplicates(changed))
    assert len(left) == 2 and unique in left
    bench = spark.createDataFrame([(1, copy)], "item_id long, text string")
    assert texts(decontamination.drop_contaminated(docs, bench)) == sorted([unique, "12 !?", "words without an id", "34"])
    model = language.fit_languages(spark.createDataFrame([("en", unique)], "lang string, text string"))
    assert texts(language.drop_undetermined(docs, model)) == sorted([copy, copy, unique, "words without an id"])


def test_lines_of_any_length_are_compared_alike(spark):
    draw = random.Random(8)
    pairs = []
    for size in (60, 150, 159, 160, 161, 170, 400, 3000):
        line = "".join(draw.choice("abcdefghijklmnopqrst ") for _ in range(size)).strip()
        near = list(line)
        for k in range(size // 40):
            near[20 + 40 * k] = "#"
        pairs.append((line, "".join(near)))
    docs = _docs(spark, [(1, "\n".join(a for a, _ in pairs)), (2, "\n".join(b for _, b in pairs))])
    rows = {r.doc_id: r for r in line_dedup.dedup_lines(docs).collect()}
    assert (rows[1].n_dropped, rows[2].n_dropped) == (0, len(pairs))


def test_line_groups_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(9)
    lines = []
    for _ in range(25):
        line = "".join(draw.choice("abcdefgh  ") for _ in range(draw.randrange(20, 220)))
        for _ in range(4):
            lines.append(line)
            at = draw.randrange(len(line))
            line = line[:at] + draw.choice("xyz") + line[at + draw.randrange(6) :]
    grams = lambda line, n: {line[k : k + n] for k in range(max(1, len(line) - n + 1))}
    alike = lambda a, b, n, least: 100 * len(grams(a, n) & grams(b, n)) >= least * len(grams(a, n) | grams(b, n))
    solid = [" ".join(line.split()) for line in lines]
    group = list(range(len(lines)))
    for k, a in enumerate(solid):
        for j in range(k):
            if alike(a, solid[j], 3, 80) and alike(a, solid[j], 8, 50):
                group = [group[j] if x == group[k] else x for x in group]
    kept = [k for k in range(len(lines)) if group.index(group[k]) == k]
    rows = line_dedup.dedup_lines(_docs(spark, enumerate(lines))).collect()
    assert sorted(r.doc_id for r in rows if not r.n_dropped) == kept


def test_line_groups_do_not_depend_on_the_parts_of_the_search(spark, monkeypatch):
    draw = random.Random(4)
    lines = ["".join(draw.choice("abcdefgh  ") for _ in range(90)) for _ in range(12)]
    docs = _docs(spark, [(k, "\n".join(line[: 30 + k] + "#" + line[31 + k :] for line in lines)) for k in range(5)])
    whole = sorted(line_dedup.dedup_lines(docs).collect())
    monkeypatch.setattr(similarity, "_PART_MEMBERS", 1)
    assert sorted(line_dedup.dedup_lines(docs).collect()) == whole
    assert [r.n_dropped for r in whole] == [0, 12, 12, 12, 12]


def test_documents_stay_when_none_has_a_language_label(spark):
    docs = _docs(spark, [(1, "some words"), (2, "12 !?"), (3, None), (4, "Wörter")]).selectExpr("*", "CAST(NULL AS string) AS lang")
    kept = language.drop_undetermined(docs, language.fit_languages(docs)).collect()
    assert {r.doc_id for r in kept} == {1, 4}


def test_disguised_insults_are_restored_and_scored(spark):
    draw = random.Random(5)
    plain = ["garden", "house", "stupor", "idea", "walking", "trees", "spring", "water", "candle", "paper"]
    rows = []
    for k in range(400):
        words = [draw.choice(plain) for _ in range(12)]
        if k % 4 == 0:
            words[3] = ("stupid", "idiot")[k % 8 // 4]
        rows.append((int(k % 4 == 0), " ".join(words)))
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "toxic int, text string"))
    texts = ["a stupid house", "a 5tup1d house", "a s t u p i d house", "a stuuuupid house", "a house in spring", None, ""]
    scores = {r.doc_id: r.predicted for r in toxicity.score_toxicity(_docs(spark, enumerate(texts)), model).collect()}
    assert [scores[k] for k in range(7)] == [1, 1, 1, 1, 0, 0, 0]
    disguised = ["stuupid", "idiiot", "st.up.id", "stu pid", "y o u i d i o t", "1d!0t", "S-T-U-P-I-D!", "paper " * 50_000 + "id iot"]
    clean = ["a stupor of ideas", "it is a stump in id", "i did it so to speak", "st. upper idle"]
    rows = toxicity.score_toxicity(_docs(spark, enumerate(disguised + clean)), model).orderBy("doc_id").collect()
    assert [r.predicted for r in rows] == [1] * len(disguised) + [0] * len(clean)


def test_scores_favour_text_like_the_target(spark):
    draw = random.Random(6)
    kinds = [[f"a{k}" for k in range(50)], [f"b{k}" for k in range(50)]]
    docs = _docs(spark, [(k, " ".join(draw.choice(kinds[k % 2]) for _ in range(80))) for k in range(200)] + [(900, None)])
    target = spark.createDataFrame([(k,) for k in range(0, 100, 2)], "doc_id long")
    scores = {r.doc_id: r.score for r in lm_scoring.score_documents(docs, target).collect()}
    assert min(scores[k] for k in range(100, 200, 2)) > max(scores[k] for k in range(101, 200, 2)) and scores[900] == 0


@pytest.mark.parametrize("block_bytes", [100, 1 << 23])
def test_losses_come_from_exact_counts(spark, block_bytes):
    texts = {k: _words(k % 7, 30) + _words(100 + k, 10) for k in range(40)}
    chosen = set(range(0, 40, 3))
    docs = _docs(spark, [(k, " ".join(words)) for k, words in texts.items()])
    target = spark.createDataFrame([(k,) for k in chosen], "doc_id long")
    rows = {r.doc_id: r for r in lm_scoring.score_documents(docs, target, block_bytes=block_bytes).collect()}
    distinct = len({word for words in texts.values() for word in words})
    for k in (0, 1, 39):
        others = [[words for j, words in texts.items() if j != k and (j in chosen or everything)] for everything in (True, False)]
        sizes = [sum(map(len, part)) for part in others]
        for part, size, loss in zip(others, sizes, (rows[k].background_loss, rows[k].target_loss)):
            scale = sizes[1] / size
            words = Counter(word for text in part for word in text)
            bigrams = Counter(pair for text in part for pair in zip(text, text[1:]))
            want = 0.0
            for before, word in zip([None, *texts[k]], texts[k]):
                alone = (words[word] * scale + 1) / (sizes[1] + distinct)
                want -= math.log((bigrams[before, word] * scale + 10 * alone) / (words[before] * scale + 10)) / len(texts[k])
            assert loss == pytest.approx(want)


def test_replies_join_the_message_they_quote(spark):
    rows = [
        (1, 1, "How are you?"),
        (2, 2, "Fine.\n> how  are you?"),
        (3, 3, "Good.\n> Fine.\n>> How are you?"),
        (4, 4, "> gone\n> > How are you?\nMe too"),
        (5, 5, None),
        (6, 6, "> never sent"),
    ]
    found = quotations.build_conversations(spark.createDataFrame(rows, "message_id long, sent_at long, text string")).collect()
    links = {r.message_id: (r.conversation_id, r.parent_id, r.depth, re.sub(r"\s+", " ", r.body)) for r in found}
    assert links[2] == (1, 1, 1, "Fine.") and links[3] == (1, 2, 2, "Good.") and links[4] == (1, 1, 1, "Me too")
    assert links[5] == (5, None, 0, "") and links[6][:3] == (6, None, 0)


def test_repeated_messages_are_one(spark):
    rows = [(1, 1, "Hello there"), (2, 2, "Hi\n> Hello there"), (2, 2, "Hi\n> Hello there"), (2, 3, "other"), (3, 3, "> Hi\nBye"), (None, 4, "x")]
    messages = spark.createDataFrame([(*row, "x", 1) for row in rows], "message_id long, sent_at long, text string, hash string, level int")
    found = quotations.build_conversations(messages).collect()
    assert sorted((r.message_id, r.parent_id or 0, r.conversation_id) for r in found) == [(1, 0, 1), (2, 1, 1), (3, 2, 1)]
    assert quotations.build_conversations(messages.where("false")).count() == 0


def test_partial_quotations_join_the_message_that_covers_most(spark):
    rows = [
        (1, 1, "The train leaves at nine.\n\nBring the blue folder."),
        (2, 2, "Lunch is at noon.\nThe room is upstairs."),
        (3, 3, "> Bring the\n> blue folder.\nWhich one?"),
        (4, 4, "> Lunch is at noon.\nGood.\n> The room is upstairs.\nFine.\n> Bring the blue folder.\nYes."),
    ]
    found = quotations.build_conversations(spark.createDataFrame(rows, "message_id long, sent_at long, text string")).collect()
    assert {r.message_id: r.parent_id for r in found} == {1: None, 2: None, 3: 1, 4: 2}


def test_common_texts_are_told_apart_by_what_they_quote(spark):
    rows = [
        (1, 1, "Is the shop open?"),
        (2, 2, "Where is the key?"),
        (3, 3, "Thanks!\n> Is the shop open?"),
        (4, 4, "Thanks!\n> Where is the key?"),
        (5, 5, "Welcome.\n> Thanks!\n>> Where is the key?"),
        (6, 6, "Sure.\n> Thanks!"),
    ]
    found = quotations.build_conversations(spark.createDataFrame(rows, "message_id long, sent_at long, text string")).collect()
    links = {r.message_id: (r.conversation_id, r.parent_id) for r in found}
    assert links[5] == (2, 4) and links[6] == (1, 3)


def test_empty_tables(spark):
    docs = _docs(spark, [])
    bench = spark.createDataFrame([], "item_id long, text string")
    labelled = spark.createDataFrame([], "lang string, toxic int, text string")
    results = [
        exact_dedup.exact_duplicates(docs),
        near_dedup.near_duplicates(docs),
        decontamination.contamination(docs, bench),
        line_dedup.dedup_lines(docs),
        packing.pack_documents(docs),
        language.identify_languages(docs, language.fit_languages(labelled)),
        toxicity.score_toxicity(docs, toxicity.fit_toxicity(labelled)),
        lm_scoring.score_documents(docs, docs),
    ]
    assert all(result.count() == 0 for result in results)
