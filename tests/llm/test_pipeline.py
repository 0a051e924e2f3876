"""Stages of the corpus pipeline; all texts are made up for the tests."""

import os
import random

import numpy as np

import corpus_pipeline
from spreadbook.llm.packing import byte_encoder

SCHEMA = "doc_id long, text string, lang string"


def test_only_texts_near_a_known_language_stay(spark):
    draw = random.Random(3)
    syllables = {"en": ["the", "and", "ing", "er", "on", "st", "wh"], "es": ["que", "los", "ci", "ado", "ar", "mi", "es"]}
    text = lambda lang, n: " ".join("".join(draw.choices(syllables[lang], k=draw.randint(1, 3))) for _ in range(n))
    clean = [(i, text(lang, 4 if i % 10 == 0 else 80), lang) for i, lang in enumerate(["en", "es"] * 40)]
    junk = " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(40))
    finnish = "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan, ja heille on annettu järki."
    docs = spark.createDataFrame([*clean, (100, junk, None), (101, finnish, None), (102, "12 34", None)], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert {r["doc_id"] for r in kept} == {i for i, _, _ in clean}


def test_least_language_score_counts_every_document(spark):
    # made-up scores: two in three are 0.9, and those without a language count for nothing
    judged = spark.range(30_000).selectExpr("if(id % 3 = 0, 0.3D, 0.9D) as score", "'en' as lang")
    unknown = spark.range(90_000).selectExpr("0.1D as score", "cast(null as string) as lang")
    assert corpus_pipeline.least_language_score(judged.unionByName(unknown)) == 0.45


def test_packed_sequences_hold_the_tokens(spark):
    texts = {1: "one two three", 2: "four " * 3000}
    docs = spark.createDataFrame([(i, t, "en") for i, t in texts.items()], SCHEMA)
    packed = sorted(corpus_pipeline.pack_sequences(spark, docs, "").collect(), key=lambda r: (r["doc_id"], r["piece"]))
    encode = byte_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for doc_id, text in texts.items():
        ids = np.frombuffer(b"".join(r["ids"] for r in packed if r["doc_id"] == doc_id), "<u4")
        assert ids[:-1].tolist() == encode(text).tolist()


def test_repeated_ids_keep_one_row_of_every_text(spark):
    draw = random.Random(5)
    a, b, c = (" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n)) for n in (60, 40, 50))
    rows = [(1, a), (1, a), (1, b), (2, b), (3, c), (4, a), (4, c), (5, "")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == sorted([(1, a), (1, b), (3, c), (5, "")])
