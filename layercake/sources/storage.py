"""Warehouse storage: four layer namespaces of catalog tables stored as ORC with Snappy.

``Warehouse`` declares the layers (``ods``, ``dwd``, ``dws``, ``ads``) and their
tables under one root folder, and writes them in the ways a nightly load needs:

* ``replace_table`` swaps the whole content of an unpartitioned table in one step:
  the new content is written to a folder of its own, to which the table then points;
* ``overwrite_partition`` replaces one named ``dt`` partition, clearing it when
  the new content is empty;
* ``overwrite_partitions`` replaces exactly the ``dt`` partitions present in
  the data and keeps all others.

Writes are clustered by (``dt``, key) with range partitioning, so a large day
is written by several tasks and every task writes files for only a few days.
Tables are created when missing and dropped only on ``reset``.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layercake import schemas as S
from layercake.comments import column_comment
from layercake.operators.keys import tie_breaker


@dataclass(frozen=True)
class TableDef:
    layer: str
    name: str
    schema: T.StructType
    partitioned: bool
    comment: str
    cluster_by: tuple[str, ...] = ()


QUALITY_REPORT = S._struct("check STRING, violations BIGINT, dt STRING")
LANDING_PROBLEMS = S._struct(
    "file_name STRING, line_no INT, problem STRING, field_cnt INT, table_name STRING, dt STRING"
)

TABLES: dict[str, TableDef] = {t.name: t for t in [
    TableDef("ods", "ods_category", S.ODS_CATEGORY, True, "Category snapshots as delivered", ("dt",)),
    TableDef("ods", "ods_user", S.ODS_USER, True, "User extracts as delivered", ("dt",)),
    TableDef("ods", "ods_product", S.ODS_PRODUCT, True, "Product extracts as delivered", ("dt",)),
    TableDef("ods", "ods_order", S.ODS_ORDER, True, "Order extracts by update time, as delivered", ("dt",)),
    TableDef("dwd", "dwd_dim_category", S.DIM_CATEGORY, False, "Type 1 category dimension"),
    TableDef("dwd", "dwd_dim_user", S.DIM_USER, False, "Type 2 user dimension"),
    TableDef("dwd", "dwd_dim_product", S.DIM_PRODUCT, False, "Type 2 product dimension"),
    TableDef("dwd", "dwd_fact_order", S.FACT_ORDER, True, "Order fact, one row per valid delivery",
             ("dt", "order_sk")),
    TableDef("dwd", "dwd_rejected_order", S.REJECTED_ORDER, True,
             "Quarantine of raw order rows kept out of the fact", ("dt",)),
    TableDef("dws", "dws_user_daily_summary", S.USER_DAILY_SUMMARY, True,
             "Orders per user and load day", ("dt", "user_sk")),
    TableDef("dws", "dws_product_daily_sales", S.PRODUCT_DAILY_SALES, True,
             "Sales per product and load day", ("dt", "product_sk")),
    TableDef("dws", "dws_product_daily_buyer", S.PRODUCT_DAILY_BUYER, True,
             "Buyers of each product per load day, for exact counts over longer periods", ("dt", "product_id")),
    TableDef("dws", "dws_user_order_state", S.USER_ORDER_STATE, False, "First and last order of every user"),
    TableDef("dws", "dws_user_state_day", S.STATE_DAY, False, "Load days counted in the first-order state"),
    TableDef("ads", "ads_daily_kpi", S.DAILY_KPI, True, "One KPI row per load day", ("dt",)),
    TableDef("ads", "ads_quality_report", QUALITY_REPORT, True, "Data-quality checks per load day", ("dt",)),
    TableDef("ods", "ods_landing_problems", LANDING_PROBLEMS, True,
             "Malformed lines of delivered files", ("dt",)),
    TableDef("dwd", "dwd_order_lifecycle", S.ORDER_LIFECYCLE, False, "Latest state and milestones of every order"),
    TableDef("dwd", "dwd_skipped_key", S.SKIPPED_KEY, True,
             "Keys skipped by the dimension builds because their rows in one extract differ", ("dt",)),
    TableDef("dwd", "dwd_erased_user", S.ERASED_USER, False, "Users whose personal data is erased"),
    TableDef("ads", "ads_published_day", S.STATE_DAY, False, "Load days that readers see"),
    TableDef("ads", "ads_run_log", S.RUN_LOG, True, "What each load read, stored, skipped and warned about", ("dt",)),
    TableDef("ads", "ads_layer_count", S.LAYER_COUNT, True, "Rows of every layer per load day", ("dt",)),
    TableDef("ads", "ads_nightly_alert", S.NIGHTLY_ALERT, True, "Unusual volumes and skipped keys", ("dt",)),
]}

#: Folders of an unpartitioned table's contents begin so, and sort by age.
VERSION = "version-"
#: Marks tables with partitions in folders that others delivered.
IN_PLACE = "layercake.in_place"


def _sql_type(dt: T.DataType) -> str:
    return dt.simpleString().upper()


class Warehouse:
    """The layered tables of one warehouse, stored under ``root``.

    ``prefix`` is prepended to the four namespace names, so several warehouses
    can live side by side in one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._written: dict[str, list[str]] = {}  # folders of each replaced table, made by this object

    # ---------------------------------------------------------------- naming
    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, name: str) -> str:
        return f"{self.namespace(TABLES[name].layer)}.{name}"

    def location(self, name: str) -> str:
        return f"{self.root}/{TABLES[name].layer}/{name}"

    # ------------------------------------------------------------------- DDL
    def create_tables(self, reset: bool = False) -> list[str]:
        """Declare the namespaces and tables; create what is missing, drop only on reset.

        Tables are external (their folders are under the warehouse root), so
        ``reset`` drops and re-declares the table definitions while the stored
        files stay where they are; partitions found at a table's location are
        registered again.
        """
        created = []
        if reset:
            for name in TABLES:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        for layer in ("ods", "dwd", "dws", "ads"):
            ns = self.namespace(layer)
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {ns} COMMENT '{layer} layer' "
                f"LOCATION '{self.root}/{layer}'"
            )
        for name, t in TABLES.items():
            if self.spark.catalog.tableExists(self.qualified(name)):
                continue
            cols = ", ".join(
                f"`{f.name}` {_sql_type(f.dataType)}"
                + " COMMENT '" + column_comment(name, f.name).replace("'", "\\'") + "'"
                for f in t.schema.fields
            )
            partition = "PARTITIONED BY (dt)" if t.partitioned else ""
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({cols}) USING orc "
                f"OPTIONS (compression 'snappy') {partition} "
                f"LOCATION '{self.location(name) if t.partitioned else self._newest(name)}' COMMENT '{t.comment}'"
            )
            if t.partitioned and self._exists(self.location(name)):
                # A catalog that did not know the table yet learns the partitions
                # already stored at its location (a warehouse outlives a session).
                self.spark.sql(f"ALTER TABLE {self.qualified(name)} RECOVER PARTITIONS")
            created.append(name)
        return created

    def _folder(self, path: str, action):
        """What ``action(file system, path)`` gives for a folder."""
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return action(hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath)

    def _exists(self, path: str) -> bool:
        return self._folder(path, lambda fs, p: fs.exists(p))

    def _newest(self, name: str) -> str:
        """The folder of an unpartitioned table's content: its last complete version, if it has any."""
        root = self.location(name)
        if not self._exists(root):
            return root
        found = [s.getPath().getName() for s in self._folder(root, lambda fs, p: fs.listStatus(p))]
        complete = [v for v in found if v.startswith(VERSION) and self._exists(f"{root}/{v}/_SUCCESS")]
        return f"{root}/{max(complete)}" if complete else root

    # ----------------------------------------------------------------- reads
    def table(self, name: str, dt: str | None = None) -> DataFrame:
        """A table, or one ``dt`` partition of it (pruned at the scan)."""
        df = self.spark.table(self.qualified(name))
        return df.where(F.col("dt") == F.lit(dt)) if dt is not None else df

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    # ---------------------------------------------------------------- writes
    def conform(self, df: DataFrame, name: str) -> DataFrame:
        """Columns in stored order (a partition column comes last), cast to the declared types."""
        t = TABLES[name]
        fields = [f for f in t.schema.fields if not (t.partitioned and f.name == "dt")]
        if t.partitioned:
            fields += [f for f in t.schema.fields if f.name == "dt"]
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])

    def _clustered(self, df: DataFrame, name: str) -> DataFrame:
        """Range-partition on the table's clustering columns plus a random tie-breaker.

        The tie-breaker lets one very large day (or key) spread over several
        writer tasks; each task still writes files for only a few days.
        """
        keys = TABLES[name].cluster_by
        if not keys:
            return df
        salted = df.withColumn("__lc_write_salt", tie_breaker(11))
        return salted.repartitionByRange(*keys, "__lc_write_salt").drop("__lc_write_salt")

    def replace_table(self, df: DataFrame, name: str) -> None:
        """Replace the whole content of an unpartitioned table in one step.

        ``df`` may read the table it replaces. Readers see the old or the new content:
        it is written once, to a new folder, and the table is then pointed there. A read
        that has begun may finish on the old folder, which goes with the next
        replacement. Only folders written by this object are removed.
        """
        folder = f"{self.location(name)}/{VERSION}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        self.conform(df, name).write.option("compression", "snappy").orc(folder)
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{folder}'")
        written = self._written.setdefault(name, [])
        written.append(folder)
        self._keep_newest(name, 2)

    def _keep_newest(self, name: str, count: int) -> None:
        written = self._written.get(name, [])
        while len(written) > count:
            self._folder(written.pop(0), lambda fs, path: fs.delete(path, True))

    def remove_superseded(self, *names: str) -> None:
        """Remove replaced contents of unpartitioned tables at once; reads begun on them fail.

        Like ``replace_table``, this removes only what this object wrote.
        """
        for name in names or tuple(self._written):
            self._keep_newest(name, 1)

    def superseded(self, name: str) -> list[str]:
        """Folders with former contents of an unpartitioned table, which earlier runs may have left."""
        root, newest = self.location(name), self._newest(name)
        if not self._exists(root):
            return []
        found = [f"{root}/{s.getPath().getName()}" for s in self._folder(root, lambda fs, p: fs.listStatus(p))]
        return sorted(f for f in found if f.startswith(f"{root}/{VERSION}") and f != newest)

    def overwrite_partition(self, df: DataFrame, name: str, dt: str, clustered: bool = False) -> None:
        """Replace partition ``dt`` with the rows of ``df`` (empty clears it).

        ``clustered`` says the rows are already range-partitioned by day and
        key (as numbered facts are), so no shuffle is added before the write.
        """
        rows = self.conform(df.where(F.col("dt") == F.lit(dt)), name).drop("dt")
        self._leave_delivered(name, lambda: {dt})
        view = f"__lc_{name}_{uuid.uuid4().hex[:8]}"
        with_day = rows.withColumn("dt", F.lit(dt))
        (with_day if clustered else self._clustered(with_day, name)).drop("dt").createOrReplaceTempView(view)
        cols = ", ".join(f"`{c}`" for c in rows.columns)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.qualified(name)} PARTITION (dt = '{dt}') "
                f"SELECT {cols} FROM {view}"
            )
        finally:
            self.spark.catalog.dropTempView(view)

    def overwrite_partitions(self, df: DataFrame, name: str, clustered: bool = False) -> None:
        """Replace exactly the ``dt`` partitions present in ``df``; keep all others.

        Dynamic overwrite is switched on for this statement only: the writer
        option is ignored by ``insertInto``, so the session setting is set and
        restored. ``clustered`` skips the clustering shuffle for rows that are
        already range-partitioned by day and key.
        """
        self._leave_delivered(name, lambda: {r.dt for r in df.select("dt").distinct().collect()})
        conf = self.spark.conf
        key = "spark.sql.sources.partitionOverwriteMode"
        before = conf.get(key)
        conf.set(key, "dynamic")
        try:
            rows = self.conform(df, name)
            rows = rows if clustered else self._clustered(rows, name)
            rows.write.insertInto(self.qualified(name), overwrite=True)
        finally:
            conf.set(key, before)

    def clear_partition(self, name: str, dt: str) -> None:
        """Leave partition ``dt`` without rows."""
        self.overwrite_partition(self.spark.createDataFrame([], TABLES[name].schema), name, dt)

    def append(self, df: DataFrame, name: str) -> None:
        self._clustered(self.conform(df, name), name).write.insertInto(self.qualified(name))

    def partitions(self, name: str) -> list[str]:
        """Partition values registered in the catalog for ``name``."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").collect()
        return sorted(r[0].split("=", 1)[1] for r in rows)

    def add_partition(self, name: str, dt: str, location: str) -> None:
        """Register a delivered folder, where it lies, as partition ``dt`` of a raw table.

        The folder holds files in the table's format, without ``dt``. It takes the place
        of a folder registered before, whose files stay. They also stay when the day is
        written anew: its rows then go to the table's own folder.
        """
        table = self.qualified(name)
        self.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{IN_PLACE}' = 'true')")
        self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (dt = '{dt}') LOCATION '{location}'")
        self.spark.sql(f"ALTER TABLE {table} PARTITION (dt = '{dt}') SET LOCATION '{location}'")

    def _leave_delivered(self, name: str, days) -> None:
        """Before ``days()`` are written, point those in delivered folders back to the table's own."""
        table = self.qualified(name)
        marked = self.spark.sql(f"SHOW TBLPROPERTIES {table}").where(F.col("key") == IN_PLACE)
        if marked.isEmpty():
            return
        for day in days() & set(self.partitions(name)):
            self.spark.sql(f"ALTER TABLE {table} PARTITION (dt = '{day}') "
                           f"SET LOCATION '{self.location(name)}/dt={day}'")


def csv_field(col) -> "F.Column":
    """A value as a CSV field: plain text, empty for NULL, quoted only when needed."""
    text = col.cast("string")
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(text.rlike('[",\r\n]'), quoted).otherwise(text)


def csv_lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` as comma-separated lines (column ``value``), without a header."""
    return df.select(F.concat_ws(",", *[csv_field(F.col(c)) for c in columns]).alias("value"))


def export_csv(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write ``df`` as comma-separated text with exactly one header line.

    Rows are written by as many tasks as ``df`` has partitions; the header is a
    one-row frame placed first, so it lands once, in the first part file.
    Decimals print at their full scale and NULL as an empty field.
    """
    spark = df.sparkSession
    header = spark.createDataFrame([(",".join(columns),)], "value string").coalesce(1)
    header.unionAll(csv_lines(df, columns)).write.mode("errorifexists").text(path)
