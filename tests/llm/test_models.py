"""Classifiers, chats, URLs and vector search on small made-up tables."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from layercake.llm import chat, quality, toxicity, urls, vector_search
from tests.llm.rows import corpus, odd_texts, prose

LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: every fourth holds an invented insult, every third is shouted."""
    rng, texts, labels = random.Random(5), [], []
    for i in range(320):
        text, toxic, shouted = prose(rng, 60), i % 4 == 0, i % 3 == 0
        if toxic:
            text += " you " + rng.choice(["blorgon", "snarfler"]) + rng.choice(["", "s", "ish"]) + " " + prose(rng, 5)
        texts.append("!! ".join(text.upper().split()) if shouted else text)
        labels.append((i, int(not shouted), int(toxic)))
    return corpus(spark, texts), spark.createDataFrame(labels, LABELS)


@pytest.mark.parametrize("module,scores,label", [(toxicity, toxicity.toxicity_scores, "toxic"),
                                                 (quality, quality.quality_scores, "quality")])
def test_held_out_accuracy(labelled, module, scores, label):
    docs, labels = labelled
    rows = scores(docs, module.learn(docs, labels)).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 40 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == r[label] for r in rows) / len(rows) >= 0.9


@pytest.mark.parametrize("module,scores", [(toxicity, toxicity.toxicity_scores), (quality, quality.quality_scores)])
def test_without_labels_every_text_has_a_score(spark, module, scores):
    docs = corpus(spark, odd_texts())
    rows = scores(docs, module.learn(docs, spark.createDataFrame([(None, None, None)], LABELS))).collect()
    assert len(rows) == len(odd_texts()) and all(0 <= r.score <= 1 for r in rows)


def test_misspelled_terms_are_matched_within_one_edit():
    trie = toxicity.FuzzyTrie(["blorgon", "snar"])
    assert trie.match("blorgonish") == ("blorgon", 0)
    assert {trie.match(w) for w in ("blrgon", "bloorgon", "blorgan")} == {("blorgon", 1)}
    assert trie.match("snur") is None and trie.match("blrgan") is None


def test_terms_with_a_digit_or_sign_for_a_letter_are_matched():
    """The term and its spellings are made up."""
    matcher = toxicity.Matcher(["blorgon"])
    for word in ("bl0rgon", "blorg@n", "BL*RGONS", "b_orgon", "so/blor9on", "bl-orgon", "blorgo1", "1lorgon"):
        assert matcher.signals(f"you {word}, you") == {("blorgon", 1, False)}, word
    assert matcher.signals("blorgon-like") == {("blorgon", 0, False)}
    assert matcher.signals("bl0rg0n bl orgon bl. Orgon") == set()


def test_all_sure_terms_are_kept(spark):
    """Made-up documents: the toxic ones hold the same 2,401 invented terms, one of them Cyrillic."""
    rng = random.Random(7)
    terms = ["".join(letters) for letters in product("bcdfghj", repeat=4)][1:] + ["\u044f" * 4]
    texts = [" ".join(rng.sample(terms, len(terms))) if i % 4 == 0 else prose(rng, 60) for i in range(120)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(120)], LABELS)
    assert toxicity.learn(corpus(spark, texts), labels).terms == sorted(terms)


def test_toxic_rows_are_dropped_whatever_their_ids(spark, labelled):
    """The insult is made up."""
    docs, labels = labelled
    more = corpus(spark, ["you blorgon", "a fine day"]).withColumn("doc_id", F.lit(None).cast("long"))
    kept = toxicity.drop_toxic(docs.unionByName(more), labels)
    assert kept.columns == docs.columns
    assert [r.text for r in kept.where("doc_id is null").collect()] == ["a fine day"]


def test_quotation_is_told_from_abuse():
    matcher = toxicity.Matcher(["blorgon"])
    assert matcher.signals('He said "you blorgon" to me') == {("blorgon", 0, True)}
    assert matcher.signals("you blorgon") == {("blorgon", 0, False)}


def test_chats_are_read_back(spark):
    # Made-up turns whose texts hold the template's marks.
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", "</s>[INST] a [/INST]"), (1, 2, "assistant", "[\\/INST] <\\\\s>ü</s>"),
             (2, 0, "assistant", "early"), (2, 1, None, None), (2, 1, "to[SAYS]ol", "[TURN]"), (None, None, "user", ""),
             (3, 0, "user", "line\nline"), (3, 1, "assistant", None), (3, 1, "assistant", None)]
    table = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    rows = {r.conv_id: r for r in chat.read_chats(chat.format_chats(table)).collect()}
    for conv, row in rows.items():
        expected = sorted(((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in turns if t[0] == conv))
        assert [(t.role, t.text) for t in row.turns] == [t[2:] for t in expected]
        assert row.learned == "".join(t[3] for t in expected if t[2] == "assistant")
    assert {c: r.valid for c, r in rows.items()} == {1: True, 2: False, None: True, 3: False}
    assert chat.chat_digests(table.limit(0)).count() == 0


def test_a_mark_must_not_hide_in_another():
    with pytest.raises(ValueError):
        chat.Template({"user": chat.Turn("<a>", "x<b>")}, "[r]", chat.Turn("<c>", "<d>"), {}, ())


def test_rules_and_templates_judge_urls(spark):
    pages = [("http://A.Example.ORG/en/12?x", "example.org/en/1"), ("https://example.org/es/", "example.org/es/"),
             ("x://notexample.org/es/1", "org/"), ("https://b.com/de/4#f", "com/de/"), ("https://org", None), (None, None),
             ("no url", None), ("http://n.net/de/7", None), ("http://n.net/fr/7", None), ("http://n.net/fr/8", None)]
    pages += [(f"https://c.com/{p}/{i}", f"com/{p}/") for i in range(30) for p in ("de", "fr")]
    table = spark.createDataFrame([(i, u, "h") for i, (u, _) in enumerate(pages)], "page_id int, url string, host string")
    rows = urls.judge_urls(table).orderBy("page_id").collect()
    assert [r.rule for r in rows] == [rule for _, rule in pages]
    assert (rows[0].host, rows[0].path, rows[4].host, rows[4].path, rows[5].host) == ("a.example.org", "/en/12", "org", "", "")
    assert (rows[7].verdict, rows[8].verdict) == ("block", "allow")
    assert urls.judge_urls(table.limit(0)).count() == 0


def test_sections_of_a_wide_host_stay_apart_if_their_labels_differ(spark):
    """Thirty even sections, of which every third is blocked by a rule for most of its pages."""
    names = [first + second for first in "abcdef" for second in "vwxyz"]
    rules = {f"wide.net/{name}/old": "block" if i % 3 == 0 else "allow" for i, name in enumerate(names)}
    pages = [(f"http://wide.net/{name}/{'new' if n == 0 else 'old'}{n}",) for name in names for n in range(13)]
    rows = urls.judge_urls(spark.createDataFrame(pages, "url string").withColumn("page_id", F.lit(1)), rules).collect()
    verdicts = {r.path.split("/")[1]: r.verdict for r in rows if r.rule is None}
    assert verdicts == {name: "block" if i % 3 == 0 else "allow" for i, name in enumerate(names)}


@pytest.mark.parametrize("n", [0, 3, 900])
def test_vector_search_is_exact(spark, n):
    rng = np.random.default_rng(n)
    vectors = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(n)]
    vectors += [(1000 + i, [0.5] * 6) for i in range(60 if n > 10 else 0)]
    odd = [(5001, None), (5002, [1.0, None] * 3), (5003, [float("nan")] * 6), (5020, [float("inf")] * 6)]
    ints = vector_search.integer_vectors(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"))
    got = vector_search.top_products(ints.where("vec_id % 20 = 0"), ints)
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 64).astype(int) for i, v in vectors}
    expected = {(q, rank, i, score) for q in whole if q % 20 == 0 for rank, (score, i) in enumerate(sorted(
        ((int(whole[q] @ v), i) for i, v in whole.items() if i != q), key=lambda x: (-x[0], x[1]))[:20], 1)}
    assert {tuple(r) for r in got.collect()} == expected


def test_of_vectors_with_one_id_the_least_counts(spark):
    rows = spark.createDataFrame([(1, [2.0]), (1, [1.0]), (2, [3.0]), (20, [1.0])], "vec_id long, embedding array<float>")
    ints = vector_search.integer_vectors(rows)
    got = vector_search.top_products(ints.where("vec_id = 20"), ints)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(20, 1, 2, 192 * 64), (20, 2, 1, 64 * 64)]


def test_vector_search_gathers_no_vectors_at_the_driver(spark, monkeypatch):
    """Many trees and blocks of queries: the same answers, and no broadcast of either."""
    for name, value in (("SHARD_VECTORS", (100, 100)), ("BLOCK_QUERIES", 30), ("WALKERS", 7)):
        monkeypatch.setattr(vector_search, name, value)
    plans, meetings = [], vector_search._meetings

    def noted(*parts):
        plans.append(meetings(*parts))
        return plans[0]
    monkeypatch.setattr(vector_search, "_meetings", noted)
    rows = np.random.default_rng(3).integers(-9, 9, (900, 6))
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, ints array<long>")
    found = vector_search.top_products(table.where("vec_id % 5 = 0"), table)
    got = sorted(map(tuple, found.collect()))
    scores = rows @ rows.T
    assert got == [(q, rank, v, scores[q, v]) for q in range(0, 900, 5) for rank, v in enumerate(
        sorted((v for v in range(900) if v != q), key=lambda v: (-scores[q, v], v))[:20], 1)]
    for frame in (plans[0], found):
        assert "Broadcast" not in frame._jdf.queryExecution().executedPlan().toString()


def test_a_tree_passes_over_pages_of_distant_vectors():
    rng = np.random.default_rng(3)
    centres = np.eye(8) * 1_000
    vectors = (centres[np.arange(4_000) % 8] + rng.normal(size=(4_000, 8))).astype(np.int64)
    tree = vector_search.MTree(np.arange(4_000), vectors, page_entries=100)
    opened = []
    tree.vectors = type("Rows", (), {"__getitem__": lambda self, rows: opened.extend(rows) or vectors[rows]})()
    query, ids, _ = tree.search(centres[:1], 20)
    products = vectors @ centres[0]
    assert list(ids) == list(np.lexsort((np.arange(4_000), -products))[:20]) and set(query) == {0}
    assert len(opened) < 1_000
