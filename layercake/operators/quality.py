"""Data-quality reports: duplicates, orphans, version faults and layer reconciliation.

Every report is an aggregate over the layers, so it runs where the data is and
returns small results. Checks that find nothing still report a zero.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.functions.dates import add_days, day_before
from layercake.functions.status import rejection_reason
from layercake.operators.dimensions import DimensionSpec
from layercake.schemas import OPEN_END_DATE, RAW_ORDER_COLUMNS, VALID_STATUSES

MONEY = "decimal(18,2)"


def duplicate_order_report(orders: DataFrame) -> DataFrame:
    """Order ids delivered more than once, with how often, over how many days.

    Identical rows are first counted per distinct row (NULLs equal), so copies
    collapse before the per-id step; ``exact_repeat_cnt`` is the number of
    rows beyond the distinct ones.
    """
    per_row = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy(*RAW_ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))
    )
    return (
        per_row.groupBy("order_id").agg(
            F.sum("__n").cast("bigint").alias("row_cnt"),
            F.count_distinct("dt").alias("dt_cnt"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            (F.sum("__n") - F.count(F.lit(1))).cast("bigint").alias("exact_repeat_cnt"),
        )
        .where(F.col("row_cnt") > 1)
    )


def quarantine_summary(rejected: DataFrame) -> DataFrame:
    """Per load day and reason: rejected rows and their amount (NULL amounts count as 0)."""
    return rejected.groupBy("dt", "reason").agg(
        F.count(F.lit(1)).alias("row_cnt"),
        F.coalesce(F.sum("order_amount"), F.lit(0)).cast(MONEY).alias("amount"),
    )


def _has_version(orders: DataFrame, dim: DataFrame, key: str, flag: str) -> DataFrame:
    """Mark rows whose ``key`` has a version valid on their load day."""
    v = dim.select(
        F.col(key).alias("__vk"), F.col("start_date").alias("__vs"), F.col("end_date").alias("__ve")
    )
    cond = (F.col(key) == F.col("__vk")) & (F.col("__vs") <= F.col("dt")) & (F.col("dt") <= F.col("__ve"))
    # Versions of one key never overlap, so the left join keeps one row per order row.
    return orders.join(v, cond, "left").withColumn(flag, F.col("__vk").isNotNull()).drop("__vk", "__vs", "__ve")


def orphan_order_report(orders: DataFrame, user_dim: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Per load day: valid rows, and those whose user or product has no version that day."""
    valid = orders.withColumn("__valid", rejection_reason().isNull())
    checked = _has_version(valid, user_dim, "user_id", "__has_user")
    checked = _has_version(checked, product_dim, "product_id", "__has_product")
    return checked.groupBy("dt").agg(
        F.count_if(F.col("__valid")).alias("valid_rows"),
        F.count_if(F.col("__valid") & ~F.col("__has_user")).alias("orphan_user_rows"),
        F.count_if(F.col("__valid") & ~F.col("__has_product")).alias("orphan_product_rows"),
    )


def version_faults(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Per business key: open versions, overlapping or missing days, bad ranges.

    Versions are ordered by start date; a version overlaps when it starts on or
    before the latest end of the versions before it, and leaves a gap when it
    starts more than one day after it.
    """
    w = Window.partitionBy(spec.key).orderBy("start_date", spec.sk).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev_end = F.max("end_date").over(w)
    flagged = dim.select(
        spec.key, "start_date", "end_date", "is_current",
        (F.col("start_date") <= prev_end).alias("__overlap"),
        (prev_end.isNotNull() & (add_days(F.col("start_date"), -1) > prev_end)).alias("__gap"),
    )
    return flagged.groupBy(spec.key).agg(
        F.count_if(F.col("is_current") == 1).alias("open_versions"),
        F.max(F.col("__overlap").cast("int")).alias("overlap"),
        F.max(F.col("__gap").cast("int")).alias("gap"),
        F.count_if(F.col("end_date") < F.col("start_date")).alias("bad_ranges"),
    )


def _labelled_checks(frame: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """One (check, violations) row per named aggregate of ``frame``, all taken in one pass."""
    counted = frame.agg(*[value.cast("bigint").alias(name) for name, value in checks.items()])
    return counted.unpivot([], list(checks), "check", "violations")


def scd2_integrity(dim: DataFrame, spec: DimensionSpec, label: str) -> DataFrame:
    """Five checks of a Type 2 dimension as (dimension, check, violations) rows."""
    faults = version_faults(dim, spec)
    per_key = _labelled_checks(faults, {
        "not_one_current": F.count_if(F.col("open_versions") != 1),
        "overlap": F.count_if(F.col("overlap") == 1),
        "gap": F.count_if(F.col("gap") == 1),
        "bad_range": F.coalesce(F.sum("bad_ranges"), F.lit(0)),
    })
    n, d = F.count(F.lit(1)), F.count_distinct(spec.sk)
    exact = (n == d) & (F.coalesce(F.min(spec.sk), F.lit(1)) == 1) & (F.coalesce(F.max(spec.sk), F.lit(0)) == n)
    keys = _labelled_checks(dim, {"sk_gap": F.when(exact, F.lit(0)).otherwise(F.lit(1))})
    return per_key.unionByName(keys).select(F.lit(label).alias("dimension"), "check", "violations")


def labelled_counts(counts: list[tuple[str, DataFrame]], label_col: str = "layer") -> DataFrame:
    """Stack labelled row counts of several frames into one small table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_cnt")).select(F.lit(label).alias(label_col), "row_cnt")
             for label, df in counts]
    return reduce(DataFrame.unionByName, parts)


def layer_reconciliation(resolved: DataFrame, fact: DataFrame, user_summary: DataFrame,
                         product_sales: DataFrame, kpi: DataFrame, days: DataFrame) -> DataFrame:
    """Per day: raw, rejected and fact rows, and counts and amounts of every layer."""
    raw = resolved.groupBy("dt").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_rows"),
    )
    f = fact.groupBy("dt").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("order_amount").alias("fact_amount")
    )
    u = user_summary.groupBy("dt").agg(
        F.sum("order_cnt").alias("user_cnt"), F.sum("order_amount").alias("user_amount")
    )
    p = product_sales.groupBy("dt").agg(
        F.sum("order_cnt").alias("product_cnt"), F.sum("order_amount").alias("product_amount")
    )
    k = kpi.select("dt", F.col("order_cnt").alias("kpi_cnt"), F.col("order_amount").alias("kpi_amount"))
    joined = reduce(lambda a, b: a.join(b, "dt", "left"), [days.select("dt"), raw, f, u, p, k])

    def zero(c: str, t: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)

    return joined.select(
        "dt", zero("raw_rows", "bigint"), zero("rejected_rows", "bigint"),
        zero("fact_rows", "bigint"), zero("fact_amount", MONEY),
        zero("user_cnt", "bigint"), zero("user_amount", MONEY),
        zero("product_cnt", "bigint"), zero("product_amount", MONEY),
        F.col("kpi_cnt").cast("bigint").alias("kpi_cnt"), F.col("kpi_amount").cast(MONEY).alias("kpi_amount"),
    )


def _open_and_overlapping(dim: DataFrame, spec: DimensionSpec, prefix: str, days: DataFrame) -> DataFrame:
    """Per day of ``days``: keys without exactly one open version, and keys with overlapping versions.

    A day counts what was known by then: versions that had started. Only the days on
    which a key's state changes are added up, so no version is repeated for the days it holds.
    """
    one, no = F.lit(1), F.lit(0)
    last = F.greatest("end_date", day_before("start_date"))
    changes = dim.select(spec.key, F.col("start_date").alias("dt"), one.alias("opened")).unionByName(
        dim.where(F.col("end_date") != OPEN_END_DATE).select(spec.key, add_days(last, 1).alias("dt"), F.lit(-1).alias("opened")))
    in_time = Window.partitionBy(spec.key).orderBy("dt")
    states = (changes.groupBy(spec.key, "dt").agg(F.sum("opened").alias("opened"))
              .withColumn("wrong", (F.sum("opened").over(in_time) != 1).cast("int")))
    not_one = states.select("dt", (F.col("wrong") - F.lag("wrong", 1, 0).over(in_time)).alias("not_one"), no.alias("overlap"))

    before = Window.partitionBy(spec.key).orderBy("start_date", spec.sk).rowsBetween(Window.unboundedPreceding, -1)
    first_overlap = (dim.select(spec.key, "start_date", (F.col("start_date") <= F.max("end_date").over(before)).alias("overlaps"))
                     .where("overlaps").groupBy(spec.key).agg(F.min("start_date").alias("dt")))
    all_changes = (not_one.unionByName(first_overlap.select("dt", no.alias("not_one"), one.alias("overlap")))
                   .unionByName(days.select("dt", no.alias("not_one"), no.alias("overlap")))
                   .groupBy("dt").agg(F.sum("not_one").alias("not_one"), F.sum("overlap").alias("overlap")))
    upto = Window.orderBy("dt")  # one row per calendar day
    return all_changes.select("dt", F.sum("not_one").over(upto).alias(f"{prefix}_not_one_current"),
                              F.sum("overlap").over(upto).alias(f"{prefix}_overlap"))


def layer_gaps(layers: dict[str, DataFrame], days: DataFrame) -> DataFrame:
    """Per day of ``days``, ``layer_gap``: 1 if the layers disagree in orders or amount (nothing counts as 0).

    Layers with an ``order_cnt`` are summed by it; the others have a row per order.
    """
    def totals(name: str, df: DataFrame) -> DataFrame:
        cnt = F.sum("order_cnt") if "order_cnt" in df.columns else F.count(F.lit(1))
        return df.groupBy("dt").agg(cnt.alias("cnt"), F.sum("order_amount").cast(MONEY).alias("amount")).select(
            "dt", F.lit(name).alias("layer"), "cnt", "amount")
    nothing = days.select("dt", F.explode(F.array(*map(F.lit, layers))).alias("layer"),
                          F.lit(0).alias("cnt"), F.lit(0).cast(MONEY).alias("amount"))
    per_layer = reduce(DataFrame.unionByName, [nothing, *[totals(n, df) for n, df in layers.items()]]).groupBy("dt", "layer").agg(
        F.sum("cnt").alias("cnt"), F.sum("amount").alias("amount"))
    same = (F.min("cnt") == F.max("cnt")) & (F.min("amount") == F.max("amount"))
    return per_layer.groupBy("dt").agg(F.when(same, 0).otherwise(1).alias("layer_gap"))


RAW_CHECKS = ("null_order_id", "bad_amount", "bad_status", "orphan_user", "orphan_product")
CHECKS = (*RAW_CHECKS, "bad_create_time", "duplicate_order_id", "user_not_one_current", "user_overlap",
          "product_not_one_current", "product_overlap", "layer_gap")


def daily_quality_reports(raw: DataFrame, rejected: DataFrame, user_dim: DataFrame, product_dim: DataFrame, layers: dict[str, DataFrame],
                          days: DataFrame, user_spec: DimensionSpec, product_spec: DimensionSpec) -> DataFrame:
    """(check, violations, dt) for every load day of ``days`` and every check, zeros included.

    ``raw``, its quarantined rows ``rejected``, and ``layers`` (the fact as ``fact``, then those
    derived from it) hold the rows of these days. Every row that breaks a rule or lacks a
    version is in quarantine, so only rows there are looked up in the dimensions. The dimensions are judged as they were known on each day.
    """
    amount, status = F.col("order_amount"), F.col("order_status")
    bad_amount, bad_status = amount.isNull() | (amount <= 0), status.isNull() | ~status.isin(*VALID_STATUSES)
    checked = _has_version(rejected.withColumn("__pass", F.col("order_id").isNotNull() & ~bad_amount & ~bad_status),
                           user_dim, "user_id", "__has_user")
    checked = _has_version(checked, product_dim, "product_id", "__has_product")
    violated = (F.col("order_id").isNull(), bad_amount, bad_status,
                F.col("__pass") & ~F.col("__has_user"), F.col("__pass") & ~F.col("__has_product"))
    per_id = raw.where(F.col("order_id").isNotNull()).groupBy("dt", "order_id").agg(F.count(F.lit(1)).alias("__n"))
    parts = [
        checked.groupBy("dt").agg(*[F.count_if(v).alias(name) for name, v in zip(RAW_CHECKS, violated)]),
        layers["fact"].groupBy("dt").agg(F.count_if(F.col("create_time").isNull()).alias("bad_create_time")),
        per_id.groupBy("dt").agg(F.count_if(F.col("__n") > 1).alias("duplicate_order_id")),
        _open_and_overlapping(user_dim, user_spec, "user", days),
        _open_and_overlapping(product_dim, product_spec, "product", days),
        layer_gaps(layers, days),
    ]
    wide = reduce(lambda found, part: found.join(part, "dt", "left"), parts, days.select("dt"))
    return wide.select("dt", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in CHECKS]).unpivot(
        ["dt"], list(CHECKS), "check", "violations").select("check", "violations", "dt")


def describe_columns(table: DataFrame, name: str) -> DataFrame:
    """Type, comment, rows, NULLs and estimated distinct values of every column, in one scan.

    Distinct values are kept in sketches of at most 16 KB a column, with a relative
    standard error under 1%; small numbers are exact.
    """
    fields = table.schema.fields
    counted = table.agg(F.count(F.lit(1)).alias("row_cnt"), *[measure for i, f in enumerate(fields) for measure in (
        F.count(f.name).alias(f"filled_{i}"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(f.name).cast("string"), 14)), F.lit(0)).alias(f"distinct_{i}"))])
    return counted.select("row_cnt", F.inline(F.array(*[F.struct(
        F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
        F.lit(f.metadata.get("comment", "")).alias("comment"), (F.col("row_cnt") - F.col(f"filled_{i}")).alias("null_cnt"),
        F.col(f"distinct_{i}").cast("double").alias("distinct_estimate")) for i, f in enumerate(fields)]))).select(
            F.lit(name).alias("table_name"), "column_name", "data_type", "comment", "row_cnt", "null_cnt", "distinct_estimate")
