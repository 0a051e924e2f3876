"""Search, url verdicts and the two networks on small made-up tables."""

import numpy as np
import pandas as pd
import pytest

from spreadbook.llm import quality_classifier, top_k_search, toxicity
from spreadbook.llm.queries import URL_RULES
from spreadbook.llm.training import sigmoid
from spreadbook.llm.url_filters import Rule, judge_urls


def test_top_k_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(top_k_search, "VECTOR_BLOCK", 50)
    random = np.random.default_rng(1)
    rows = random.integers(-9, 9, (240, 24))
    rows[100:180] = rows[100]
    table = [(i, r.tolist(), 0) for i, r in enumerate(rows)] + [(900, None, 0), (901, [1, None], 0), (None, [1], 0), (3, rows[3].tolist(), 0)]
    vectors = spark.createDataFrame(table, "vec_id long, vector array<long>, score int")
    found = top_k_search.top_k(vectors.where("vec_id % 40 = 0"), vectors, 5).toPandas()
    for query in range(0, 240, 40):
        scores = sorted((-int(s), i) for i, s in enumerate(rows @ rows[query]) if i != query)[:5]
        own = found[found["query_id"] == query].sort_values("rank")
        assert list(zip(-own["score"], own["vec_id"])) == scores and list(own["rank"]) == [1, 2, 3, 4, 5]
    few = vectors.where("vec_id < 3")
    assert top_k_search.top_k(few, few, 5).count() == 6
    assert top_k_search.top_k(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_url_rules_and_spreading_trust(spark):
    rules = [Rule("block", "bad"), Rule("allow", "good.bad", "/en/"), Rule("allow", "fine")]
    link = '<a href="http://{}/x">'
    pages = [
        (1, "http://A.bad/x?q", ""), (2, "https://m.good.bad/en/1#t", None), (3, "http://notbad/x", ""), (4, None, ""),
        (5, "no scheme", ""), (6, "http://farm.tld/1", link.format("a.bad")), (7, "http://hub.fine/1", link.format("shop.tld")),
        (8, "http://shop.tld/?a=://b", ""), (9, "http://worst.bad/1", link.format("a.bad")), (9, "http://worst.bad/1", ""),
    ]
    docs = spark.createDataFrame([(*p, "mine") for p in pages], "page_id long, url string, html string, host string")
    found = judge_urls(docs, rules, threshold=0.2).collect()
    assert len(found) == len(pages)
    by_id = {r["page_id"]: r for r in found}
    assert (by_id[1]["host"], by_id[1]["path"], by_id[1]["rule"], by_id[1]["verdict"]) == ("a.bad", "/x", "bad/", "block")
    assert (by_id[2]["rule"], by_id[2]["verdict"]) == ("good.bad/en/", "allow")
    assert [by_id[i]["verdict"] for i in (3, 4, 5, 8)] == ["allow"] * 4 and by_id[4]["host"] == by_id[5]["path"] == ""
    assert by_id[6]["rule"] is None and by_id[6]["verdict"] == "block"
    assert by_id[8]["trust"] > 0 and by_id[8]["path"] == "/"
    assert judge_urls(docs.limit(0), rules).count() == 0


def test_hosts_that_link_only_to_blocked_ones_are_blocked(spark):
    page = lambda *hosts: "".join(f'<a href="http://{h}/x">' for h in hosts)
    pages = [(i, f"http://farm{i}.tld/", page("seen.net")) for i in range(12)]
    pages += [(20, "http://seen.net/", ""), (21, "http://www.lone.tld/", page("unseen.net")), (22, "http://lone.tld/", ""),
              (23, "http://list.tld/", page("unseen.net", *(f"site{i}.tld" for i in range(9)))), (24, "http://reader.tld/", page("list.tld"))]
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), URL_RULES).collect()
    verdicts = {r["page_id"]: r["verdict"] for r in found}
    assert all(verdicts[i] == "block" for i in [*range(12), 20, 21]) and verdicts[23] == verdicts[24] == "allow"
    assert all(0 <= r["distrust"] <= 1 for r in found)


def slope(loss, weights, at, step=1e-5):
    weights[at] += step
    above = loss()
    weights[at] -= 2 * step
    below = loss()
    weights[at] += step
    return (above - below) / (2 * step)


def test_recurrent_gradients_match_differences():
    random = np.random.default_rng(0)
    network = toxicity.GatedNetwork()
    network.weights["attend"] += random.normal(size=network.weights["attend"].shape)
    inputs, present = random.normal(size=(7, 4, toxicity.INPUTS)), np.arange(7)[:, None] < np.array([7, 5, 3, 1])
    labels, weights = np.array([1, 0, 1, 0]), np.ones(4)

    def loss():
        p = sigmoid(network.logits(inputs, present))
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in network.gradients(inputs, present, labels, weights).items():
        at = tuple(random.integers(0, n) for n in gradient.shape)
        assert gradient[at] == pytest.approx(slope(loss, network.weights[name], at), rel=1e-4, abs=1e-7)


def made_up(n, mark, random):
    """Plain texts, half of them with ``mark`` somewhere inside."""
    words = lambda k: ["".join(random.choice(list("aeioulnrst"), 5)) for _ in range(k)]
    rows = []
    for i in range(n):
        text = words(random.integers(5, 120))
        if i % 2:
            for _ in range(3):
                text.insert(random.integers(0, len(text)), mark)
        rows.append((" ".join(text), i % 2))
    return pd.DataFrame(rows, columns=["text", "label"])


@pytest.mark.parametrize("module, mark", [(toxicity, "zugwort"), (quality_classifier, "$$$###!!!")])
def test_networks_find_marked_texts_they_have_not_seen(module, mark):
    random = np.random.default_rng(2)
    model = module.train(made_up(300, mark, random))
    unseen = made_up(200, mark, random)
    scores = model.scores(list(unseen["text"]))
    assert ((scores >= 0.5) == unseen["label"]).mean() > 0.95
    assert np.allclose(model.scores(list(unseen["text"][:1])), scores[:1], atol=1e-5)
    odd = model.scores([None, "", "x" * 100_000, prose_end(mark)])
    assert np.isfinite(odd).all() and odd[0] == odd[1] and odd[3] > 0.5
    assert len(module.train(unseen.iloc[:0]).scores(["a", None])) == 2


def prose_end(mark):
    return "tresa lonis " * 5000 + f"{mark} {mark} {mark}"


def test_scored_tables_keep_rows_and_columns(spark):
    sample = made_up(60, "zugwort", np.random.default_rng(4))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(sample["text"])] + [(77, None, "y")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(v), int(v)) for i, v in enumerate(sample["label"])] + [(5000, None, 1)], "doc_id long, toxic int, quality int")
    for found in (toxicity.score_toxicity(docs, labels, docs), quality_classifier.score_quality(docs, labels.limit(0), docs)):
        rows = found.collect()
        assert found.columns == ["doc_id", "score", "predicted"] and len(rows) == 61
        assert all(0 <= r["score"] <= 1 for r in rows)
