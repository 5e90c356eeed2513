"""Operator properties against brute-force versions on rows the tests build."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from layercake.functions import conform, for_date
from layercake.operators import categories as cats
from layercake.operators import keys
from layercake.operators import summaries as sums
from layercake.operators.keys import surrogate_key
from layercake.plans.model import LayeredModel
from layercake import schemas as S


def _sort_key(row):
    return tuple((v is not None, v) for v in row)


def test_surrogate_key_matches_a_global_sort_under_skew(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([None, 1, 2, 3, 4, 5]), rnd.choice([None, "a", "b", "é", "Z"])) for _ in range(3000)]
    rows += [(7, "hot")] * 1500  # one group of identical copies holds a third of the rows
    df = spark.createDataFrame(rows, "k int, v string").repartition(7)
    keyed = surrogate_key(df, ["k", "v"], "sk", num_partitions=6).collect()
    assert sorted(r.sk for r in keyed) == list(range(1, len(rows) + 1))
    by_key = sorted(keyed, key=lambda r: r.sk)
    assert [(r.k, r.v) for r in by_key] == sorted(rows, key=_sort_key)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_surrogate_key_numbers_the_null_group_too(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(keys, "BROADCAST_OFFSETS", broadcast_rows)
    df = spark.createDataFrame([(g, i) for i in range(20) for g in (None, "a")], "g string, k int")
    keyed = surrogate_key(df, ["k"], "sk", group_by=["g"], num_partitions=4).collect()
    assert sorted((r.g or "", r.sk) for r in keyed) == [(g, i) for g in ("", "a") for i in range(1, 21)]


def test_surrogate_key_restarts_per_group_and_honours_start(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice(["d1", "d2", "d3"]), rnd.randint(0, 50)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g string, k int")
    keyed = surrogate_key(df, ["k"], "sk", group_by=["g"], start=100, num_partitions=5).collect()
    for g in ("d1", "d2", "d3"):
        part = sorted((r for r in keyed if r.g == g), key=lambda r: r.sk)
        assert [r.sk for r in part] == list(range(101, 101 + len(part)))
        assert [r.k for r in part] == sorted(r.k for r in part)


def test_approx_counts_stay_within_five_percent(spark, medium_dir):
    m = LayeredModel(spark, medium_dir)
    exact = {r.dt: r.n for r in m.fact.groupBy("dt").agg(F.count_distinct("user_sk").alias("n")).collect()}
    for r in sums.approx_daily_active_users(m.fact).collect():
        assert abs(r.dau_estimate - exact[r.dt]) <= 0.05 * exact[r.dt]
    exact_b = {(r.dt, r.product_sk): r.buyer_cnt for r in sums.distinct_buyers(m.fact).collect()}
    doubled = m.fact.unionByName(m.fact)  # repeated rows of one user never raise the estimate
    for r in sums.approx_distinct_buyers(doubled).collect():
        want = exact_b[(r.dt, r.product_sk)]
        assert abs(r.buyer_estimate - want) <= 0.05 * want


def test_ancestry_flags_broken_links_cycles_and_ambiguity(spark):
    # made-up hierarchy: 300>303>311 is three deep; 50 and 51 point at each other;
    # 60 has two parents; 70 points at a missing id; 80 has a NULL parent.
    rows = [(300, "r", 0), (303, "c", 300), (311, "g", 303), (50, "x", 51), (51, "y", 50),
            (60, "p", 300), (60, "p", 303), (61, "under-60", 60), (70, "lost", 99),
            (80, "loose", None), (311, "g", 303), (None, "header", None)]
    df = spark.createDataFrame([(*r, "2025-03-01") for r in rows], S.ODS_CATEGORY)
    got = {r.category_id: (r.root_id, r.depth, r.path, r.status) for r in cats.ancestry(df, "2025-03-01").collect()}
    assert got == {
        300: (300, 1, "300", "ok"), 303: (300, 2, "300>303", "ok"), 311: (300, 3, "300>303>311", "ok"),
        50: (None, None, None, "cycle"), 51: (None, None, None, "cycle"),
        60: (None, None, None, "ambiguous"), 61: (None, None, None, "ambiguous"),
        70: (None, None, None, "broken"), 80: (None, None, None, "broken"),
    }


def test_conform_casts_without_failing_and_keeps_rows(spark):
    # made-up rows: a number that does not fit a TINYINT and text that is no number
    df = spark.createDataFrame([("1", "300", "x", "2025-03-01"), ("2", "7", "12.5", "2025-03-02")],
                               "a string, b string, c string, dt string")
    target = S._struct("a BIGINT, b TINYINT, c DECIMAL(10,2), missing INT, dt STRING")
    got = [tuple(r) for r in conform(df, target).orderBy("a").collect()]
    assert got == [(1, None, None, None, "2025-03-01"), (2, 7, Decimal("12.50"), None, "2025-03-02")]
    assert for_date(df, "2025-03-02").count() == 1
    with pytest.raises(ValueError):
        for_date(df, "2025-02-30")
