"""Session settings and the shared scratch folder.

``build_session`` is a convenience for command-line use and tests; library
functions accept any session. Lineage is cut with reliable checkpoints in the
folder the cluster names in ``spark.checkpoint.dir``. Only a local session may
leave it unset; it then uses a folder beside its warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the warehouse jobs rely on for scale: adaptive execution coalesces
# small shuffle partitions, splits skewed join partitions (one user may place a
# large share of all orders) and turns joins with a measured-small side into
# broadcasts at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.orc.compression.codec": "snappy",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "layercake", extra: dict | None = None) -> SparkSession:
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, which every executor must reach.

    A cluster has to name it in ``spark.checkpoint.dir``: without it this raises
    ``ValueError``, since a folder of one machine would lose the others' files.
    A local session falls back to a folder under its warehouse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = fallback_checkpoint_dir(sc.master, spark.conf.get("spark.sql.warehouse.dir"))
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fallback_checkpoint_dir(master: str, warehouse: str) -> str:
    """The checkpoint folder of a session that names none; only local ones get one."""
    if master != "local" and not master.startswith("local["):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    return f"{warehouse.rstrip('/')}/_checkpoints"


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared checkpoint folder, for written tables."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions.

    Naming it in a repartition keeps adaptive execution from merging partitions, for
    steps that hold much more in memory than they read.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and return it as read from there, without its lineage.

    Columns are stored as Parquet: that takes a fraction of the room of whole rows, and
    later steps read only the columns they need.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
