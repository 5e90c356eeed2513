"""Erased users, published days, the run log and day-wise quality reports. Rows built here are made up for the tests."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from layercake.jobs import analysis_sql
from layercake.jobs import warehouse_jobs as wj
from layercake.operators import dimensions as dims
from layercake.operators import quality as q
from layercake.plans import erasure, nightly, publishing
from layercake.schemas import DIM_USER, RAW_SCHEMAS, USER_TRACKED

from .support import assert_same_rows, duckdb_rows

DAYS = [f"2025-03-0{d}" for d in range(1, 6)]
#: Orders per day: the fourth day has more than twice as many as usual.
VOLUMES = (4, 4, 5, 20, 6)


def rows(spark, name, values):
    return spark.createDataFrame(values, RAW_SCHEMAS[name])


@pytest.fixture
def landed(spark):
    from decimal import Decimal
    users = [(u, f"secretname{u}", 1, "c", "p", "2024-01-01 00:00:00", DAYS[0]) for u in (1, 2, 3)]
    users += [(2, "secretname2", 1, "moved", "p", None, DAYS[2]), (None, "user_name", None, None, None, None, DAYS[0])]
    orders, n = [], 0
    for day, volume in zip(DAYS, VOLUMES):
        for i in range(volume):
            n += 1
            orders.append((n, 1 + i % 3, 5, Decimal(3), 2, f"{day} 10:00:00", None, day))
    orders += [(1, 1, 5, Decimal(3), 3, "bad", None, DAYS[1]), (900, 1, 5, None, 2, None, None, DAYS[1]),
               (901, 77, 5, Decimal(1), 2, None, None, DAYS[2]), (None, 1, 5, Decimal(1), 9, None, None, DAYS[2])]
    wh = wj.new_warehouse(spark, "testaudit")
    nightly.land_raw(wh, {"ods_user": rows(spark, "ods_user", users), "ods_order": rows(spark, "ods_order", orders),
                          "ods_product": rows(spark, "ods_product", [(5, "p", 1, None, "b", DAYS[0])])})
    return wh


def content(wh, *tables):
    return {t: Counter(map(tuple, wh.table(t).collect())) for t in tables}


def stored_text(wh):
    """Rows of every data file under the warehouse that name a user, whether a table uses it or not."""
    files = [str(p) for p in Path(wh.root.removeprefix("file:")).rglob("*.orc") if "user" in str(p)]
    frames = [wh.spark.read.orc(f) for f in files]
    return {r.user_name for f in frames if "user_name" in f.columns for r in f.select("user_name").collect()}


def test_erased_users_leave_no_personal_data_and_change_no_figure(spark, landed):
    wh = landed
    nightly.backfill(wh)
    figures = ("dwd_fact_order", "dws_user_daily_summary", "dws_product_daily_sales", "ads_daily_kpi", "dws_user_order_state")
    before, dim = content(wh, *figures), wh.table("dwd_dim_user").collect()
    assert "secretname2" in stored_text(wh)
    requests = spark.createDataFrame([(2,), (2,), (None,), (555,)], "user_id long")
    got = {r.user_sk: r for r in erasure.erase_users(wh, requests).collect()}
    assert len(dim) == len(got) == 4
    for old in dim:
        erased = dict.fromkeys(USER_TRACKED) if old.user_id == 2 else {}
        assert got[old.user_sk].asDict() == old.asDict() | erased
    assert content(wh, *figures) == before
    assert wh.table("ods_user").count() == 5
    assert stored_text(wh) == {"secretname1", "secretname3", "user_name", None}

    # Again: nothing changes. A later extract arrives without the user's data and opens no version.
    stored = content(wh, "ods_user", "dwd_dim_user")
    erasure.erase_users(wh, requests)
    assert content(wh, "ods_user", "dwd_dim_user") == stored
    late = [(2, "secretname2", 1, "again", "p", None, DAYS[4]), (3, "renamed", 1, "c", "p", None, DAYS[4])]
    nightly.land_raw(wh, {"ods_user": rows(spark, "ods_user", late)})
    nightly.run_day(wh, DAYS[4])
    assert "secretname2" not in stored_text(wh)
    assert Counter(r.user_id for r in wh.table("dwd_dim_user").collect()) == {1: 1, 2: 2, 3: 2}


def test_days_with_alerts_are_held_until_released(landed):
    wh = landed
    report = {r.dt: r for r in publishing.load_audited(wh).collect()}
    held = {r.dt for r in wh.table("ads_nightly_alert").select("dt").distinct().collect()}
    assert DAYS[3] in held and DAYS[0] not in held
    for day in DAYS:
        assert report[day].published == (day not in held) and (report[day].alerts > 0) == (day in held)
        assert (report[day].order_cnt is None) == (report[day].dau is None) == (day in held)
    for name in publishing.READABLE:  # all layers of a date or none
        assert {r.dt for r in publishing.readers_table(wh, name).select("dt").distinct().collect()} == set(DAYS) - held
    with pytest.raises(ValueError):
        publishing.release(wh, ["2031-01-01"])
    publishing.release(wh, [DAYS[3]])
    assert DAYS[3] in publishing.published_days(wh)
    publishing.release(wh)
    everything = content(wh, *publishing.READABLE)
    assert {n: Counter(map(tuple, publishing.readers_table(wh, n).collect())) for n in publishing.READABLE} == everything
    # Loading one date anew judges it alone: the others stay released.
    publishing.load_audited(wh, DAYS[3], DAYS[3])
    assert publishing.published_days(wh) == set(DAYS) - {DAYS[3]}
    assert content(wh, *publishing.READABLE) == everything


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_published_days_and_run_log_match_reference(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    wh = wj.landed_warehouse(spark, source_dir, "testreference")
    assert_same_rows(publishing.load_audited(wh), *duckdb_rows(source_dir, analysis_sql.AUDITED_PUBLISH))
    assert_same_rows(wh.table("ads_run_log"), *duckdb_rows(source_dir, analysis_sql.NIGHTLY_RUN_LOG))


def test_run_log_and_quality_report(landed):
    wh = landed
    nightly.backfill(wh)
    log = {r.dt: r.asDict() for r in wh.table("ads_run_log").collect()}
    assert [log[d]["raw_rows"] for d in DAYS] == [4, 6, 7, 20, 6]
    assert [log[d]["rejected_rows"] for d in DAYS] == [0, 1, 2, 0, 0]
    assert all(r["raw_rows"] == r["rejected_rows"] + r["fact_rows"] and r["kpi_rows"] == 1 for r in log.values())
    assert [log[d]["new_user_versions"] for d in DAYS] == [3, 0, 1, 0, 0]
    assert [log[d]["new_orders"] for d in DAYS] == list(VOLUMES)
    found = {(r.dt, r.check): r.violations for r in wh.table("ads_quality_report").collect()}
    assert len(found) == len(DAYS) * len(q.CHECKS)
    assert {k: v for k, v in found.items() if v} == {
        (DAYS[1], "bad_amount"): 1, (DAYS[1], "bad_create_time"): 1, (DAYS[2], "null_order_id"): 1,
        (DAYS[2], "bad_status"): 1, (DAYS[2], "orphan_user"): 1}
    assert [log[d]["failed_checks"] for d in DAYS] == [0, 2, 3, 0, 0]
    tables = ("ads_run_log", "ads_quality_report", "ads_layer_count", "ads_nightly_alert")
    before = content(wh, *tables)
    nightly.run_day(wh, DAYS[2])
    assert content(wh, *tables) == before


def test_version_faults_are_counted_as_known_on_each_day(spark):
    """User 1 is sound, 2 has days shared by two versions, 3 has a gap, 4 ended for good."""
    spans = [(1, 1, 2), (1, 3, None), (2, 1, 3), (2, 3, None), (3, 1, 1), (3, 4, None), (4, 2, 3)]
    dim = spark.createDataFrame([(i, u, None, None, None, None, None, DAYS[a - 1], DAYS[b - 1] if b else "9999-12-31", int(not b))
                                 for i, (u, a, b) in enumerate(spans, 1)], DIM_USER)
    days = spark.createDataFrame([(d,) for d in DAYS[1:]], "dt string")
    got = q._open_and_overlapping(dim, dims.USER_DIMENSION, "user", days).where(F.col("dt").isin(*DAYS[1:]))
    want = {}
    for n in range(2, 6):
        known = {u: [(a, b or 99) for v, a, b in spans if v == u and a <= n] for u in (1, 2, 3, 4)}
        wrong = sum(bool(v) and sum(b >= n for _, b in v) != 1 for v in known.values())
        want[DAYS[n - 1]] = (wrong, int(n >= 3))
    assert {r.dt: (r.user_not_one_current, r.user_overlap) for r in got.collect()} == want
