"""Sinks: day-folder exports, snapshot stores with an atomic switch, keyed merges.

Plain files are not transactional, so a keyed store is a folder of immutable snapshots plus
small pointer files. A merge writes a complete new snapshot, then publishes a newer pointer
with a rename; readers follow the newest pointer, so they see the old or the new store, never
a mix, and nothing is deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file by creating a temporary file and renaming it to a new name."""
    fs, hpath = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, hpath):
        raise RuntimeError(f"could not publish {path}")


def _read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream))
    line = reader.readLine()
    reader.close()
    return line


_POINTER = "_CURRENT-"


def current_snapshot(spark: SparkSession, store: str) -> str | None:
    """Path of the store's current snapshot (named by its newest pointer), or None when empty."""
    fs, hpath = _fs(spark, store.rstrip("/"))
    if not fs.exists(hpath):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    pointers = sorted(n for n in names if n.startswith(_POINTER) and not n.endswith(".tmp"))
    if not pointers:
        return None
    return f"{store.rstrip('/')}/{_read_text(spark, f'{store.rstrip('/')}/{pointers[-1]}')}"


def read_store(spark: SparkSession, store: str) -> DataFrame | None:
    path = current_snapshot(spark, store)
    return spark.read.parquet(path) if path else None


def write_snapshot(spark: SparkSession, df: DataFrame, store: str) -> str:
    """Write ``df`` as a new snapshot of ``store`` and switch the pointer to it."""
    name = f"snapshot-{uuid.uuid4().hex[:12]}"
    path = f"{store.rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    _write_text(spark, f"{store.rstrip('/')}/{_POINTER}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}", name)
    return path


def upsert(current: DataFrame | None, updates: DataFrame, key: Sequence[str], set_cols: Sequence[str],
           insert_only: Sequence[str] = ()) -> DataFrame:
    """Keyed merge: keys in ``updates`` take its ``set_cols``; ``insert_only`` columns keep the
    current value when the key exists; keys only in ``current`` keep every column."""
    key = list(key)
    if current is None:
        return updates
    u = updates.select(*key, *[F.col(c).alias(f"_u_{c}") for c in list(set_cols) + list(insert_only)]).withColumn("_in_u", F.lit(True))
    j = current.join(u, key, "full")
    out = [F.col(k) for k in key]
    for c in current.columns:
        if c in key:
            continue
        if c in set_cols:
            out.append(F.when(F.col("_in_u"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        elif c in insert_only:
            out.append(F.coalesce(F.col(c), F.col(f"_u_{c}")).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def replace_by_key(current: DataFrame | None, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``updates`` replace current rows with the same key; other rows stay."""
    if current is None:
        return updates
    kept = current.join(updates.select(*key).distinct(), list(key), "left_anti")
    return kept.unionByName(updates, allowMissingColumns=True)


def publish(spark: SparkSession, df: DataFrame, store: str, key: Sequence[str] = ("_id",)) -> DataFrame:
    """Replace documents of the same key in ``store`` and switch readers to the result."""
    merged = replace_by_key(read_store(spark, store), df, key)
    path = write_snapshot(spark, merged, store)
    return spark.read.parquet(path)


def save_table(df: DataFrame, table: str, mode: str = "overwrite", partition_by: Sequence[str] = (), path: str | None = None) -> DataFrame:
    """Replace or append to a named table of the session's catalogue, and read it back.

    ``mode`` is 'overwrite' or 'append'; with ``path`` the table's files lie there instead of in the warehouse.
    """
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def replace_partitions(df: DataFrame, table: str, partition_by: Sequence[str], covered: Sequence[Sequence[str]] = (), path: str | None = None) -> DataFrame:
    """Replace those partitions of a named table that ``df`` has rows for, or that ``covered`` lists; others stay.

    A covered partition without rows becomes empty, so a re-run never leaves rows of an earlier one.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        return save_table(df, table, "errorifexists", partition_by, path)
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        df.select(spark.table(table).columns).write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set(setting, before)
    if covered:
        written = {tuple(str(v) for v in r) for r in df.select(*partition_by).distinct().collect()}
        others = ", ".join(f"cast(null as {f.dataType.simpleString()})" for f in df.schema if f.name not in partition_by)
        for values in sorted({tuple(v) for v in covered} - written):
            place = ", ".join(f"{c} = '{v}'" for c, v in zip(partition_by, values, strict=True))
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({place}) SELECT {others} WHERE false")
    return spark.table(table)


def write_json_day(df: DataFrame, root: str, day: str, files: int) -> str:
    """Overwrite the folder ``root/day`` with ``files`` gzip JSON files (upstream stays parallel)."""
    path = f"{root.rstrip('/')}/{day}"
    df.repartition(files).write.mode("overwrite").option("compression", "gzip").json(path)
    return path


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = (),
                  sort_by: Sequence[str] = (), files: int | None = None) -> None:
    """Parquet output, optionally partitioned and sorted within each file; ``files`` sets the
    number of output tasks by a shuffle, so the upstream stages keep their parallelism."""
    out = df.repartition(files, *partition_by) if files else df
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "append", partition_by: Sequence[str] = ()) -> None:
    """Header CSV output, optionally partitioned (for example by a report date)."""
    writer = df.write.mode(mode).option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_dataset(spark: SparkSession, fmt: str, path: str, schema=None, **options) -> DataFrame:
    """Any Spark data source (Parquet, CSV, JSON arrays with ``multiLine``, a table format)."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_sharded(df: DataFrame, path: str, shard: str, sort_by: Sequence[str], tasks: int | None = None) -> None:
    """One Parquet folder per shard value, rows ordered by ``sort_by`` within each file.

    Range partitioning on (shard, sort keys) splits a large shard over several tasks whose
    files hold consecutive, non-overlapping runs of the shard's order.
    """
    tasks = tasks or df.sparkSession.sparkContext.defaultParallelism
    (df.repartitionByRange(tasks, shard, *sort_by).sortWithinPartitions(shard, *sort_by)
       .write.mode("overwrite").partitionBy(shard).parquet(path))
