"""Document operators against brute-force versions; all texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from spreadbook.llm.decontamination import find_benchmark_passages
from spreadbook.llm.language_id import identify_language, language_profiles
from spreadbook.llm.line_dedup import drop_recurring_lines
from spreadbook.llm.near_duplicates import near_duplicates
from spreadbook.llm.packing import byte_encoder, pack, place, tokenised_pieces
from spreadbook.llm.passages import anchor_blocks, cut_recurring_passages
from spreadbook.llm.storage import stored
from spreadbook.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, component_id string, n_tokens string"
RANDOM = random.Random(7)
VOCABULARY = ["".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(2, 7))) for _ in range(400)]


def prose(n):
    return " ".join(RANDOM.choices(VOCABULARY, k=n))


def frame(spark, texts, schema=SCHEMA):
    """Documents with extra columns named like results."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in texts], schema)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


ODD_TEXTS = [None, "", "  \n\t ", "a", "one two\n\nthree", "café   x  y", "<|endoftext|> end", "x" * 5000, prose(3000)]


def test_token_counts_equal_whole_encodings(spark):
    from tokenizers import Tokenizer

    texts = [*ODD_TEXTS, *(prose(50) for _ in range(20))]
    whole = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    found = count_tokens(frame(spark, enumerate(texts)), tokenizer("word_bpe_49k.json"), max_tokens=100, split_words=True)
    assert found.columns == ["doc_id", "component_id", "n_bytes", "n_tokens", "over_limit"]
    for row in found.collect():
        text = texts[row["doc_id"]] or ""
        n = len(whole.encode(text, add_special_tokens=False))
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), n, n > 100)
    pieces = count_tokens(frame(spark, enumerate(texts)), tokenizer("piece_bpe_32k.model"))
    assert pieces.where("n_tokens = 0").count() >= 2 and pieces.count() == len(texts)


def test_packed_pieces_restore_every_document(spark):
    from tokenizers import Tokenizer

    texts = [*ODD_TEXTS, *(prose(RANDOM.randint(1, 60)) for _ in range(80))]
    whole = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    pieces = tokenised_pieces(frame(spark, enumerate(texts)), tokenizer("byte_bpe_50k.tiktoken"), 64, with_ids=True)
    rows = pack(pieces, 64).orderBy("doc_id", "piece").collect()
    restored, used = {}, {}
    for r in rows:
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"] <= 256
        assert r["start"] * 4 == len(restored.get(r["doc_id"], b"")) and (r["piece"] == 0 or r["length"] == 64)
        restored[r["doc_id"]] = restored.get(r["doc_id"], b"") + r["ids"]
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(restored[i], "<u4").tolist() == ids
    for places in used.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert pack(pieces.limit(0), 64).count() == 0


@pytest.mark.parametrize("text", [" " * 1_100_000, "a" + " \n" * 600_000 + "b <|endoftext|>  "])
def test_very_long_white_space_is_encoded_whole(text):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")).encode(text, add_special_tokens=False)
    assert byte_encoder(tokenizer("byte_bpe_50k.tiktoken"))(text).tolist() == whole.ids


@pytest.mark.parametrize("counts", [{}, {10: 1}, {10: 3}, {6: 5, 4: 5}, {7: 2, 3: 1, 2: 3, 1: 1}, {6: 3, 5: 3, 1: 2}])
def test_placement_is_whole_and_near_the_bound(counts):
    runs = place(dict(counts), 10)
    filled = {}
    for length, _, count, first, offset in runs:
        for sequence in range(first, first + count):
            filled.setdefault(sequence, []).append((offset, length))
    assert sorted(n for places in filled.values() for _, n in places) == sorted(n for n, c in counts.items() for _ in range(c))
    assert all(sum(n for _, n in places) <= 10 for places in filled.values())
    assert len(filled) <= -(-sum(n * c for n, c in counts.items()) // 10) + 1 + counts.get(6, 0)


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_duplicate_groups_equal_all_pairs_comparison(spark):
    base = prose(150).split()
    near = []
    for _ in range(40):
        words = list(base)
        for at in RANDOM.sample(range(150), RANDOM.randint(0, 7)):
            words[at] = prose(1)
        near.append(" ".join(words))
    texts = dict(enumerate([*ODD_TEXTS, "", prose(3), *near, near[0].upper(), *(prose(40) for _ in range(30))]))
    texts |= {100 + i: texts[20 + i] for i in range(5)}
    sets, parts = {i: shingle_set(t) for i, t in texts.items()}, {i: i for i in texts}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a]
              and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in linked:
            parts[a] = parts[b] = min(parts[a], parts[b])
    docs = frame(spark, [*texts.items(), (20, texts[20]), (None, "no id")])
    found = near_duplicates(docs).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        if r["doc_id"] is not None:
            assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), parts[r["doc_id"]])
            assert r["kept"] == (r["doc_id"] == r["component_id"])
    assert near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_passages_are_found_whole_and_edited(spark):
    items = [prose(30), prose(18), "too short", None]
    edited = items[0].split()
    edited[1] = "changed"
    texts = [f"{prose(40)} {items[0]} {prose(9)}", " ".join(edited), f"{prose(5)}\n{items[1].upper()}!",
             " ".join(items[0].split()[:12]) + " " + prose(60), *ODD_TEXTS, prose(500)]
    benchmark = spark.createDataFrame([(i, t, 0) for i, t in enumerate(items)], "item_id long, text string, start int")
    found = find_benchmark_passages(frame(spark, enumerate(texts)), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 0), (2, 1)}
    exact = next(r for r in found if r["doc_id"] == 0)
    assert (exact["start"], exact["n_words"], exact["similarity"]) == (40, 30, 1.0)
    assert find_benchmark_passages(frame(spark, enumerate(texts)), benchmark.limit(0)).count() == 0


def test_recurring_lines_stay_in_one_document(spark):
    notice = "All rights reserved by the owner"
    varied = [f"Page {n} of the printed edition" for n in range(6)]
    own = [prose(12) for _ in range(6)]
    texts = [f"{own[i]}\n{notice}\n{varied[i]}" for i in range(6)]
    docs = frame(spark, [*enumerate(texts), (6, None), (7, ""), (8, "once only here\nonce only here"), (None, notice)])
    found = {r["doc_id"]: r for r in drop_recurring_lines(docs).collect()}
    assert found[0]["text"] == texts[0] and found[None]["text"] == notice
    assert all(found[i]["text"] == own[i] and found[i]["n_dropped"] == 2 for i in range(1, 6))
    assert found[6]["text"] is None and found[7]["text"] == "" and found[8]["n_dropped"] == 0
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_passages_inside_different_lines_stay_in_one_document(spark):
    passage, short = prose(62), prose(30)
    own = [(prose(20 + i), prose(15)) for i in range(6)]
    texts = [f"{a} {passage} {b}\n{b} {short} {a}" for a, b in own]
    wrapped = f"{own[5][0]}\n{passage.replace(' ', '  ', 9)}\n{own[5][1]}"
    rows = [*enumerate(texts[:5]), (5, wrapped), (6, None), (7, passage), (None, texts[0])]
    found = {r["doc_id"]: r for r in drop_recurring_lines(frame(spark, rows)).collect()}
    assert found[0]["text"] == found[None]["text"] == texts[0] and found[0]["n_passages"] == 0
    assert all(found[i]["text"] == f"{own[i][0]} {own[i][1]}\n{own[i][1]} {short} {own[i][0]}" for i in range(1, 5))
    assert found[5]["text"] == f"{own[5][0]}\n{own[5][1]}" and found[5]["n_passages"] == 1
    assert found[6]["text"] is None and found[7]["text"] == ""


def test_long_lines_go_from_the_second_document_on_but_not_from_near_copies(spark):
    line, short, copied = prose(60), prose(20), prose(300)
    own = [prose(80) for _ in range(2)]
    rows = [(i, f"{short}\n{own[i]}\n{line}") for i in range(2)] + [(2, copied), (3, f"{copied} {prose(9)}")]
    found = {r["doc_id"]: r["text"] for r in drop_recurring_lines(frame(spark, rows)).collect()}
    assert found == {**dict(rows), 1: f"{short}\n{own[1]}"}


def test_passage_cuts_equal_a_word_by_word_comparison(spark):
    shared = [[f"s{i}w{at}" for at in range(130)] for i in range(4)]
    texts, holders = {}, {}
    for i in range(40):
        start, part = RANDOM.randrange(60), list(RANDOM.choice(shared))
        part[RANDOM.randrange(130)] = f"edit{i % 3}"
        texts[i] = [f"d{i}w{at}" for at in range(60)] + part[start:start + 70] + RANDOM.choice(shared)[:55]
        for at in range(len(texts[i]) - 49):
            holders.setdefault(tuple(texts[i][at:at + 50]), set()).add(i)
    expected = {}
    for i, text in texts.items():
        first, later = set(), set()
        for at in range(len(text) - 49):
            found = holders[tuple(text[at:at + 50])]
            if len(found) > 1:
                (first if min(found) == i else later).update(range(at, at + 50))
        expected[i] = [word for at, word in enumerate(text) if at in first or at not in later]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in texts.items()], "doc_id long, text string")
    assert {r["doc_id"]: r["text"].split() for r in cut_recurring_passages(docs, min_docs=2).collect()} == expected


def test_words_around_an_anchor_that_all_documents_share_are_compared_once():
    passage = prose(300)
    alone, inside = anchor_blocks(passage), anchor_blocks(f"{prose(80)} {passage} {prose(80)}")
    common = {tuple(row) for row in alone} & {tuple(row) for row in inside}
    assert len(alone) < 40 and len(common) >= len(alone) - 2


def test_stored_tables_pass_long_texts_in_small_batches(spark):
    def sizes(frames):
        for frame in frames:
            yield frame.assign(id=len(frame))[:1]

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    found = stored(spark.range(0, 5000, 1, 1).mapInPandas(sizes, "id long"), "batch-sizes")
    assert [r["id"] for r in found.collect()] == [1000] * 5
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


def test_languages_are_told_apart(spark):
    letters = {"aa": "abcdefg", "bb": "defghijk"}
    text = lambda lang, n: " ".join("".join(RANDOM.choices(letters[lang], k=4)) for _ in range(n))
    rows = [(i, text(lang, 60), lang) for i in range(40) for lang in letters]
    labelled = spark.createDataFrame([*rows, (99, None, "aa"), (98, text("aa", 3), None)], "doc_id long, text string, lang string")
    profiles = language_profiles(labelled)
    asked = [(i, text(lang, 40), lang) for i in range(20) for lang in letters]
    odd = [(50, None, "und"), (51, "12 34 !", "und"), (52, "² Ⅷ", "und")]
    found = identify_language(spark.createDataFrame([*asked, *odd], "doc_id long, text string, score string"), profiles)
    assert all(r["lang_pred"] == truth[2] and 0 <= r["score"] <= 1 for r, truth in zip(found.collect(), [*asked, *odd]))
