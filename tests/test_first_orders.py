"""The stored first-order state agrees with the whole history, whatever the order of runs. Rows are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from layercake.jobs import warehouse_jobs as wj
from layercake.operators import buyers
from layercake.plans import nightly
from layercake.schemas import RAW_SCHEMAS

DAYS = [f"2025-03-0{d}" for d in range(1, 7)]


def orders(spark, rows):
    """(user, creation day or text, load day) as raw orders."""
    full = [(i, user, 5, 3, 2, f"{created} 10:00:00", None, day) for i, (user, created, day) in enumerate(rows, 1)]
    names = "a long, b long, c long, d int, e int, f string, g string, h string"
    return spark.createDataFrame(full, names).toDF(*RAW_SCHEMAS["ods_order"].names).select(
        *(F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS["ods_order"]))


def expected(rows):
    """User: first day, last day, the load day as a new buyer; and new buyers per day."""
    state = {}
    for day in DAYS:
        for user in {u for u, _, d in rows if d == day}:
            known = [c for u, c, d in rows if u == user and d <= day and c[:2] == "20"]
            first, last, new = min(known, default=None), max(known, default=None), state.get(user, (None,) * 3)[2]
            state[user] = first, last, new or (day if first == day else None)
    return state


def stored(wh):
    return {r.user_id: tuple(r)[1:] for r in wh.table("dws_user_order_state").collect()}


def new_per_day(wh):
    return {r.dt: r.new_user_cnt for r in wh.table("ads_daily_kpi").collect() if r.new_user_cnt}


def counts(state):
    return {day: n for day in DAYS if (n := sum(new == day for _, _, new in state.values()))}


@pytest.fixture
def landed(spark):
    rng = random.Random(2)
    rows = [(rng.randint(1, 8), rng.choice([*[d for d in DAYS if d <= day][-3:], "bad"]), day) for day in DAYS for _ in range(5)]
    wh = wj.new_warehouse(spark, "teststate")
    users = [(u, f"u{u}", 1, "c", "p", None, DAYS[0]) for u in range(1, 9)] + [(3, "moved", 1, "d", "p", None, DAYS[2])]
    nightly.land_raw(wh, {
        "ods_user": spark.createDataFrame(users, RAW_SCHEMAS["ods_user"]),
        "ods_product": spark.createDataFrame([(5, "p", 1, None, "b", DAYS[0])], RAW_SCHEMAS["ods_product"]),
        "ods_order": orders(spark, rows)})
    return wh, rows


def test_nights_reruns_and_redelivered_days(spark, landed):
    wh, rows = landed
    for day in (DAYS[1], DAYS[3], DAYS[5]):  # skipped days count through their raw orders
        nightly.run_day(wh, day)
    assert stored(wh) == expected(rows)
    state, kpi = stored(wh), new_per_day(wh)
    nightly.run_day(wh, DAYS[3])
    assert (stored(wh), new_per_day(wh)) == (state, kpi)
    # The first day loses its orders but for an older one of user 1: later days get new buyers.
    changed = [r for r in rows if r[2] != DAYS[1]] + [(1, "2025-02-01", DAYS[1])]
    nightly.land_raw(wh, {"ods_order": orders(spark, [r for r in changed if r[2] == DAYS[1]])})
    nightly.run_day(wh, DAYS[1])
    assert stored(wh) == expected(changed)
    assert new_per_day(wh) == {d: n for d, n in counts(expected(changed)).items() if d in (DAYS[1], DAYS[3], DAYS[5])}


def test_backfill_gives_the_same_state(landed):
    wh, rows = landed
    nightly.backfill(wh)
    assert stored(wh) == expected(rows)
    assert new_per_day(wh) == counts(expected(rows))


def test_folding_day_by_day_equals_the_whole(spark):
    rng = random.Random(5)
    shares = [(u, d, *sorted([rng.choice(DAYS), rng.choice(DAYS)])) for u in range(9) for d in DAYS if rng.random() < 0.6]
    table = spark.createDataFrame(shares, "user_id long, dt string, first_order_date string, last_order_date string")
    folded = buyers.first_orders(table.where(F.col("dt") <= DAYS[2]))
    for day in DAYS[3:]:
        folded = buyers.first_orders(table.where(F.col("dt") == day), folded)
    assert sorted(map(tuple, folded.collect())) == sorted(map(tuple, buyers.first_orders(table).collect()))


def test_runs_leave_counts_skipped_keys_and_alerts(spark, landed):
    """A night and a backfill record the same; user 4 is delivered with two names, and the fifth day has many orders."""
    wh, rows = landed
    rows = rows + [(2, DAYS[4], DAYS[4])] * 30
    twice = [(4, name, 1, "c", "p", None, DAYS[4]) for name in ("one", "other")]
    nightly.land_raw(wh, {"ods_order": orders(spark, rows), "ods_user": spark.createDataFrame(twice, RAW_SCHEMAS["ods_user"])})
    nightly.backfill(wh)
    tables = ["ads_layer_count", "dwd_skipped_key", "ads_nightly_alert", "dwd_order_lifecycle"]
    content = {t: sorted(map(tuple, wh.table(t).collect()), key=repr) for t in tables}
    counts = {(r.layer, r.dt): r.row_cnt for r in wh.table("ads_layer_count").collect()}
    assert counts["ods_order", DAYS[4]] == counts["dwd_fact_order", DAYS[4]] == 35
    assert [tuple(r) for r in wh.table("dwd_skipped_key").collect()] == [("ods_user", 4, DAYS[4])]
    assert {r.measure for r in wh.table("ads_nightly_alert", DAYS[4]).collect()} >= {"skipped_users", "raw_rows", "order_amount"}
    nightly.run_day(wh, DAYS[4])
    assert {t: sorted(map(tuple, wh.table(t).collect()), key=repr) for t in tables} == content
