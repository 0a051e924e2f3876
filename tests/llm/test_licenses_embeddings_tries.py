"""Licence scans, whitening and prefix tries on small rows made up for the tests."""

import hashlib
import re

import numpy as np
import pytest

from spreadbook.llm.license_rules import ANCHORS, GRANT, NAME, Signature, signatures
from spreadbook.llm.license_scan import scan_licenses
from spreadbook.llm.prefix_trie import prefix_trie
from spreadbook.llm.queries import document_licenses
from spreadbook.llm.whitening import whiten

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def test_every_signature_holds_its_anchor_and_compiles():
    rules = signatures()
    assert len(rules) > 300 and len({r.label for r in rules}) > 80
    for rule in rules:
        assert rule.anchor in ANCHORS and re.compile(rule.pattern)
        if rule.priority == NAME:
            assert rule.anchor in rule.pattern


@pytest.mark.parametrize("text, labels", [
    ("Licensed under the GNU Lesser General Public License, version 2.1.", ["lgpl-2.1"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["gpl-3.0"]),
    ("Licensed under CC BY-NC 4.0.", ["cc-by-nc-4.0"]),
    ("SPDX-License-Identifier: Apache-2.0", ["apache-2.0"]),
    ("Use it by the MIT  LICENCE; or by the\nMozilla Public License v2.0", ["mit", "mpl-2.0"]),
    ("Ich komme mit und fahre unter der Brücke, under the bridge", []),
    ("submit license, MIT's license, mit license", []),
])
def test_nested_finds_give_way(spark, text, labels):
    found = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string"), PHRASES).first()
    assert [f["label"] for f in found["finds"]] == labels and (found["score"] > 0) == bool(labels)


def test_phrases_keep_all_their_places(spark, tmp_path):
    texts = [None, "", "...", "MIT license", "the mit license, the Apache License and a Lesser General Public License, mit-license",
             "x " * 30_000 + "mit license " * 9_000, "İ MİT license é mit license"]
    rows = [(i, t, "x", 0.5) for i, t in enumerate(texts)] + [(3, texts[3], "y", None), (None, "apache license", "z", None)]
    spark.createDataFrame(rows, "doc_id long, text string, labels string, score double").write.parquet(f"{tmp_path}/documents.parquet")
    found = document_licenses(spark, str(tmp_path)).collect()
    expected = []
    for doc_id, text, *_ in rows:
        lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        expected.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted({label for _, label in places}))))
    assert sorted(map(str, (tuple(r)[:6] for r in found))) == sorted(map(str, expected))
    for row in found:
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_own_rules_and_empty_tables(spark):
    rules = [Signature("inner", "licen", "plain", "plain licen[cs]e", NAME), Signature("outer", "licen", "very", "very plain licen[cs]e now", GRANT)]
    docs = spark.createDataFrame([(1, "very plain license now"), (2, "a plain licence")], "doc_id long, text string")
    found = {r["doc_id"]: [tuple(f) for f in r["finds"]] for r in scan_licenses(docs, {}, rules).collect()}
    assert found == {1: [(0, 3, "outer", GRANT)], 2: [(1, 2, "inner", NAME)]}
    assert scan_licenses(docs.limit(0), PHRASES).count() == 0


def test_whitening_is_exact_far_from_the_origin(spark):
    random = np.random.default_rng(3)
    x = (random.normal(size=(300, 5)) @ random.normal(size=(5, 5)) * 50).astype(int) + 10 ** 12
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(x)] + [(7, x[0].tolist(), 2.0)] * 50
    odd = [(None, None, None), (1, [1, 2], 0.0), (2, [None] * 5, 0.0), (3, [], 0.0)]
    found = whiten(spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, whitened double"), 3).toPandas()
    fit = np.unique(x, axis=0)
    z = (fit - 10 ** 12).astype(float)
    values, axes = np.linalg.eigh(np.cov(z.T, bias=True))
    assert len(found) == 3 * len(rows) and set(found["n"]) == {len(fit)} and found["identity_error"].max() < 1e-9
    for k in range(3):
        part = found[(found["component"] == k + 1) & (found["vec_id"] != 7)].sort_values("vec_id")
        own = (np.delete(x, 7, axis=0) - 10 ** 12 - z.mean(axis=0)) @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        assert np.allclose(np.abs(part["whitened"]), np.abs(own), atol=1e-8)
        assert np.allclose(part["explained"], values[-1 - k] / values.sum())
    n, total = len(fit), fit.astype(object).sum(axis=0)
    exact = [int(sum((n * a - t) ** 2 for a, t in zip(map(int, v), total))) for v in x]
    by_id = found[found["component"] == 1].drop_duplicates("vec_id").set_index("vec_id")["deviation"]
    assert all(by_id[i] == exact[i] for i in range(300) if i != 7)
    same = spark.createDataFrame([(1, [3, 3]), (2, [3, 3])], "vec_id long, vector array<int>")
    assert whiten(same).count() == 0 and whiten(same.limit(0)).count() == 0


@pytest.mark.parametrize("local_nodes", [1000, 2])
def test_trie_of_conversations(spark, local_nodes):
    # Made-up chat turns: conversations 1-3 begin alike, 4 repeats 1, 5 has no turns, 8 is one long chain.
    rows = [(1, 0, "u", "hi"), (1, 1, "a", "yes"), (2, 0, "u", "hi"), (2, 1, "a", "noé"), (3, 0, "u", "hi"),
            (4, 0, "u", "hi"), (4, None, None, None), (6, None, None, None), (6, 0, "u", "hi"), (None, 1, "u", "lost"),
            *((8, t, "u", str(t)) for t in range(40)), (8, 39, "u", "39")]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(5,), (1,)], "conv_id long")
    found = {(r[0], r[1]): tuple(r)[2:] for r in prefix_trie(turns, ids, local_nodes).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert len(found) == 1 + 3 + 2 + 41
    assert found[1, 0] == (None, 7, 3, 4, 2 * 2 + 2, digest("5"))
    assert found[1, 1] == (1, 3, 2, 2, 4, digest("3"))
    assert found[2, 2] == (1, 1, 0, 1, 0, digest("2"))
    assert found[4, 2] == (4, 2, 0, 1, 2, digest("4,6"))
    assert found[8, 1] == (1, 1, 1, 1, 0, digest("")) and found[8, 41] == (8, 1, 0, 1, 0, digest("8"))
    assert prefix_trie(turns.limit(0)).count() == 0
