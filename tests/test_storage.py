"""Warehouse storage: overwrite semantics, file formats, exports, catalog recovery."""

from __future__ import annotations

import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from layercake import schemas as S
from layercake.schemas import KPI_COLUMNS
from layercake.sources.storage import Warehouse, export_csv


@pytest.fixture()
def wh(spark, scratch):
    w = Warehouse(spark, os.path.join(scratch, "wh"), prefix=f"t{abs(hash(scratch)) % 10**8}_")
    w.create_tables()
    return w


def _kpi_rows(spark):
    # made-up KPI rows: a tie-rounded average, a zero rate and an empty day
    rows = [(2, 2, 4, D("46.02"), 2, D("21.02"), D("0.5000"), D("11.51"), D("0.2500"), "2024-03-01"),
            (0, 0, None, None, None, None, None, None, None, "2024-03-03")]
    return spark.createDataFrame(rows, S.DAILY_KPI)


def test_static_and_dynamic_partition_overwrites(spark, wh):
    kpi = _kpi_rows(spark)
    wh.overwrite_partitions(kpi, "ads_daily_kpi")
    assert wh.partitions("ads_daily_kpi") == ["2024-03-01", "2024-03-03"]
    wh.overwrite_partitions(kpi.where(F.col("dt") == "2024-03-03").withColumn("dau", F.lit(7).cast("bigint")),
                            "ads_daily_kpi")
    got = {r.dt: r.dau for r in wh.table("ads_daily_kpi").collect()}
    assert got == {"2024-03-01": 2, "2024-03-03": 7}  # the other day is kept
    wh.overwrite_partition(kpi.limit(0), "ads_daily_kpi", "2024-03-01")
    assert {r.dt for r in wh.table("ads_daily_kpi").collect()} == {"2024-03-03"}  # cleared when empty


def test_replace_table_may_read_itself_and_stores_orc_snappy(spark, wh):
    rows = spark.createDataFrame([(1, 1, "Home 家", 0, "无", 1), (2, 2, " Lamps ", 1, "Home 家", 2)],
                                 S.DIM_CATEGORY)
    wh.replace_table(rows, "dwd_dim_category")
    wh.replace_table(wh.table("dwd_dim_category").withColumn("level", F.col("level") + 1), "dwd_dim_category")
    got = sorted(tuple(r) for r in wh.table("dwd_dim_category").collect())
    assert got == [(1, 1, "Home 家", 0, "无", 2), (2, 2, " Lamps ", 1, "Home 家", 3)]
    files = wh.table("dwd_dim_category").inputFiles()
    assert files and all(f.endswith(".snappy.orc") for f in files)


def test_replaced_tables_change_in_one_step(spark, wh):
    def rows(n):
        return spark.createDataFrame([(n, n, "Home", 0, "none", 1)], S.DIM_CATEGORY)
    wh.replace_table(rows(1), "dwd_dim_category")
    reader = wh.table("dwd_dim_category")  # has begun to read the first content
    wh.replace_table(rows(2), "dwd_dim_category")
    assert [r.category_sk for r in reader.collect()] == [1]
    assert [r.category_sk for r in wh.table("dwd_dim_category").collect()] == [2]
    wh.replace_table(rows(3), "dwd_dim_category")
    assert len(os.listdir(wh.location("dwd_dim_category"))) == 2  # the first content is gone
    other = Warehouse(spark, wh.root, prefix=wh.prefix + "later_")
    other.create_tables()
    assert [r.category_sk for r in other.table("dwd_dim_category").collect()] == [3]


def test_create_tables_never_drops_and_recovers_partitions(spark, wh):
    wh.overwrite_partitions(_kpi_rows(spark), "ads_daily_kpi")
    assert wh.create_tables() == []  # nothing new, nothing dropped
    assert wh.table("ads_daily_kpi").count() == 2
    other = Warehouse(spark, wh.root, prefix=wh.prefix + "again_")  # a catalog that never saw the tables
    other.create_tables()
    assert other.partitions("ads_daily_kpi") == ["2024-03-01", "2024-03-03"]
    assert other.table("ads_daily_kpi").count() == 2
    wh.create_tables(reset=True)
    assert wh.table("ads_daily_kpi").count() == 2  # reset drops the declarations, not the stored files


def test_csv_export_has_one_header_and_plain_decimals(spark, scratch):
    path = os.path.join(scratch, "kpi_csv")
    export_csv(_kpi_rows(spark).repartition(3), path, KPI_COLUMNS)
    lines = [r.value for r in spark.read.option("lineSep", "\n").text(path).collect()]
    assert lines.count(",".join(KPI_COLUMNS)) == 1
    assert "2024-03-01,2,2,4,46.02,2,21.02,0.5000,11.51,0.2500" in lines
    assert "2024-03-03,0,0,,,,,,," in lines
    assert len(lines) == 3


def test_delivered_folders_become_partitions_where_they_lie(spark, wh, scratch):
    """Made-up users: a first delivery, and a corrected one that takes its place."""
    for name in ("first", "corrected"):
        spark.createDataFrame([(1, name)], "user_id long, user_name string").write.orc(f"{scratch}/{name}")
        for _ in range(2):  # registering a folder again changes nothing
            wh.add_partition("ods_user", "2025-01-08", f"{scratch}/{name}")
        assert [(r.user_name, r.dt) for r in wh.table("ods_user").collect()] == [(name, "2025-01-08")]
    assert spark.read.orc(f"{scratch}/first").count() == 1


def test_delivered_files_stay_when_their_day_is_written_anew(spark, wh, scratch):
    """Made-up users: two delivered folders, then both days land again in the two ways of writing."""
    days = ["2025-01-08", "2025-01-15"]
    for day in days:
        spark.createDataFrame([(1, day)], "user_id long, user_name string").write.orc(f"{scratch}/{day}")
        wh.add_partition("ods_user", day, f"{scratch}/{day}")
    anew = spark.createDataFrame([(2, "new", None, None, None, None, day) for day in days], S.ODS_USER)
    wh.overwrite_partitions(anew.where(F.col("dt") == days[0]), "ods_user")
    wh.overwrite_partition(anew, "ods_user", days[1])
    assert sorted((r.user_id, r.dt) for r in wh.table("ods_user").collect()) == [(2, day) for day in days]
    for day in days:
        assert [tuple(r) for r in spark.read.orc(f"{scratch}/{day}").collect()] == [(1, day)]
