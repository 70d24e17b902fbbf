"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "bizlens",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the operators assume (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_checkpoint_dir(spark)
    return spark


def use_checkpoint_dir(spark: SparkSession) -> str:
    """Point checkpoints at the shared folder that `spark.checkpoint.dir` names.

    Where it is unset, local sessions use a folder below the warehouse; on a cluster that may be a
    disk of the driver alone, so the setting is needed there.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not spark.conf.get("spark.checkpoint.dir", None) and not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that every executor reaches")
        below_warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or below_warehouse)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, kind: str) -> str:
    """A path for this run's output in the shared checkpoint folder; not yet created."""
    return f"{use_checkpoint_dir(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"


def pin(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint folder and cut its lineage.

    Used where later steps read the same rows twice and must see identical values,
    and to keep recomputation short when an executor is lost.
    """
    use_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, kind: str) -> DataFrame:
    """Write `df` once as Parquet in the shared checkpoint folder and read it from there.

    Takes a fraction of a checkpoint's room, and later steps read only the columns they need.
    """
    path = new_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
