"""Periodic runs, fill-in-the-middle examples and vector groups against brute-force versions."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from layercake.llm import infilling, vector_groups, word_runs
from tests.llm.rows import corpus, odd_texts


def brute_runs(words, periods, shortest):
    """Every maximal stretch of every period, without those that a smaller period explains."""
    found = []
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            smaller = any(all(words[i] == words[i - p] for i in range(start + p, end)) for p in range(1, period))
            if end - start >= max(shortest, periods * period) and not smaller:
                found.append((start, end - start, period))
            start = end - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("periods,shortest", [(4, 6), (5, 12)])
def test_runs_equal_brute_force(periods, shortest):
    rng = random.Random(7)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 2)):
            at = rng.randint(0, len(words))
            words[at:at] = [rng.randrange(4) for _ in range(rng.randint(1, 7))] * rng.randint(2, 7)
        assert word_runs.find_runs(words, periods, shortest) == brute_runs(words, periods, shortest), words


def test_run_report(spark):
    texts = [*odd_texts(), "a b " * 3, "a b " * 4 + "a", "x " * 9 + "y " * 9, "p q r s " * 6 + "end", "z z " * 7]
    rows = {r.doc_id: r for r in word_runs.run_report(corpus(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = brute_runs(words, 4, 6) if len(words) < 500 else []
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2])) if runs else (None, None, None)
        got = rows[doc_id]
        assert (got.n_runs, got.start, got.length, got.period) == (len(runs), *best)
        assert got.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert got.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert got.collapsed_sha256 == hashlib.sha256(kept).hexdigest()


def example(doc_id, text):
    """The form, cuts and output of one text, written plainly."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    text = text or ""
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_infilling_equals_plain_version_and_is_undone(spark, monkeypatch):
    monkeypatch.setattr(infilling, "SLICE_BYTES", 300)
    texts = [*odd_texts(), "<P", "a<S>b", "<", "S>", "\U0001f600é\n<" * 9, "ü", *("tide <M ash>" * i for i in range(40))]
    made = infilling.fill_in_middle(corpus(spark, texts))
    rows = made.withColumn("back", infilling.restored(F.col("form"), F.col("output"))).collect()
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: example(i, t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.back for r in rows} == {i: t or "" for i, t in enumerate(texts)}


def test_infilling_of_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "ash oak"), (None, "ash oak"), (3, None), (3, "fern")], "doc_id int, text string")
    rows = infilling.fill_in_middle(docs).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        ((i, *example(i, t)) for i, t in [(None, "ash oak"), (None, "ash oak"), (3, None), (3, "fern")]), key=str)


def grouped(rows, least):
    """Links and smallest reachable id by comparing all pairs."""
    def unit(v):
        v = np.array([np.nan if x is None else x for x in v or []] + [0.0] * (8 - len(v or [])))
        size = np.linalg.norm(v)
        return v / size if np.isfinite(size) and size > 0 else v * np.nan
    units = np.array([unit(v) for _, v, _ in rows])
    labels = np.array([np.nan if c is None else c for _, _, c in rows], float)
    near = (units @ units.T >= least) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    roots = np.array([i for i, _, _ in rows])
    while True:
        reached = np.minimum(roots, np.where(near, roots, roots.max()).min(axis=1))
        if (reached == roots).all():
            return sorted((i, int(n), int(r), bool(i == r)) for (i, _, _), n, r in zip(rows, near.sum(axis=1), roots))
        roots = reached


@pytest.mark.parametrize("block", [8, 1024])
def test_vector_groups_equal_brute_force(spark, block):
    """A crowd of near copies, looser groups, scaled and repeated vectors and unusable ones."""
    rng = np.random.default_rng(4)
    rows = []
    for spread, members in [(0.03, 60), (0.12, 25), (0.2, 12), (0.05, 3), *[(0.0, 2)] * 4, *[(0.1, 1)] * 40]:
        centre = rng.standard_normal(8)
        centre /= np.linalg.norm(centre)
        rows += [((centre + spread * rng.standard_normal(8)) * rng.uniform(0.1, 9), int(rng.integers(2)) * (members < 10))
                 for _ in range(members)]
    rows = [(int(i), v.astype(np.float32).tolist(), c) for i, (v, c) in zip(rng.permutation(len(rows)) * 3, rows)]
    same = rows[0][1]
    rows += [(900, same, None), (901, None, 0), (902, [], 0), (903, [0.0] * 8, 0), (904, [float("nan"), *same[1:]], 0),
             (905, [None, *same[1:]], 0), (906, [float("inf"), *same[1:]], 0), (907, [2.0], 1), (908, [1.0, 0.1], 1), (909, [3e-38], 1)]
    table = spark.createDataFrame([(*r, 1, 2, 3) for r in rows],
                                  "vec_id long, embedding array<float>, label int, row int, root int, size int").repartition(5)
    got = vector_groups.near_duplicate_vectors(table, recall=0.999999, block=block).collect()
    assert sorted(map(tuple, got)) == grouped(rows, 0.93)


@pytest.mark.parametrize("block", [16, 1024])
def test_links_among_many_near_strangers(spark, block):
    """Pairs at a cosine of 0.96 among hundreds at 0.88, which fill the same buckets."""
    rng = np.random.default_rng(8)

    def away(near, cosine):
        way = rng.standard_normal(64)
        way -= way @ near * near
        return cosine * near + np.sqrt(1 - cosine ** 2) * way / np.linalg.norm(way)
    centre = away(np.eye(64)[0], 0.0)
    ones = [away(centre, 0.94) for _ in range(250)]
    vectors = ones + [away(v, 0.96) for v in ones]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    got = vector_groups.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block=block)
    assert sorted(map(tuple, got.collect())) == grouped(rows, 0.93)


def test_vector_groups_of_repeated_rows_and_empty_tables(spark):
    schema = "vec_id int, embedding array<double>, label string"
    rows = [(5, [1.0, 2.0], "a"), (5, [1.0, 2.0], "a"), (None, [1.0, 2.1], "a"), (None, [9.0, -2.0], "a"), (7, [1.0, 2.0], "b")]
    got = vector_groups.near_duplicate_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False), (None, 0, None, True), (7, 0, 7, True)], key=str)
    assert vector_groups.near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0
    assert word_runs.run_report(spark.createDataFrame([], "doc_id int, text string")).count() == 0
    assert infilling.fill_in_middle(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_tables_find_pairs_at_the_threshold():
    """The share of such pairs that meet in a bucket is at least the recall asked for."""
    rng = np.random.default_rng(1)
    bits, tables = vector_groups.table_shape(5000)
    planes = rng.standard_normal((64, bits * tables))
    one, way = rng.standard_normal((2, 2000, 64))
    one /= np.linalg.norm(one, axis=1)[:, None]
    way -= (way * one).sum(axis=1)[:, None] * one
    way /= np.linalg.norm(way, axis=1)[:, None]
    two = 0.93 * one + np.sqrt(1 - 0.93 ** 2) * way
    same = ((one @ planes > 0) == (two @ planes > 0)).reshape(2000, tables, bits).all(axis=2).any(axis=1)
    assert same.mean() > 0.98
