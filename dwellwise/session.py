"""Spark session construction and the shared work folder.

Jobs that cut lineage or write intermediate tables put them under the folder named by
``spark.checkpoint.dir``. On a cluster that setting must name shared storage; a local
session without it gets a fresh temporary folder so tests and laptops work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_RUN_DIRS: dict[str, str] = {}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "dwellwise",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings every job here assumes (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or a directory set with ``setCheckpointDir``). A local
    session without one is given a new temporary folder; any other session must set it.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        current = sc._jsc.sc().getCheckpointDir()
        if current.isDefined():
            base = os.path.dirname(current.get().rstrip("/"))
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; it must name storage shared by the cluster"
            )
        base = tempfile.mkdtemp(prefix="dwellwise-")
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for ``name`` inside this application's run folder (never reused across runs)."""
    app = spark.sparkContext.applicationId
    if app not in _RUN_DIRS:
        _RUN_DIRS[app] = f"{checkpoint_root(spark)}/dwellwise-run-{uuid.uuid4().hex[:12]}"
    return f"{_RUN_DIRS[app]}/{name}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A folder for ``name`` that no earlier call has used."""
    return work_dir(spark, f"{name}-{uuid.uuid4().hex[:8]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that its plan runs once for several readers."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
