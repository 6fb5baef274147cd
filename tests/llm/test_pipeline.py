"""The corpus pipeline on a table with repeated and missing ids. All texts are made up for the test."""

from __future__ import annotations

import random
import zlib

import corpus_pipeline
from candlelake.llm.tokens import TextEncoder, read_tokenizer


def test_only_copies_benchmark_text_and_texts_without_letters_go(spark, tmp_path):
    draw = random.Random(21)
    text = lambda: " ".join("".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(60))
    first, second, third, leaked, fourth = (text() for _ in range(5))
    rows = [(1, first), (1, second), (2, first.upper()), (None, third), (3, third + " more"), (4, f"{second} {leaked}"), (None, "12 !?"), (5, None), (6, fourth), (6, fourth)]
    docs = spark.createDataFrame([(k, x, "en", "s", len(x or "")) for k, x in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    encoder = TextEncoder(read_tokenizer())
    sums = {name: zlib.crc32(encoder.encode(x) + bytes(4)) for name, x in {"first": first, "upper": first.upper(), "second": second, "third": third, "more": third + " more", "fourth": fourth}.items()}
    packed = [r.ids_crc32 for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert len(packed) == 4 and {sums["second"], sums["fourth"]} <= set(packed)
    assert len({sums["first"], sums["upper"]} & set(packed)) == len({sums["third"], sums["more"]} & set(packed)) == 1
