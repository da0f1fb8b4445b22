"""Dated folders: finding those that exist, and reading only those a job asks for."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY = "[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]"


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Existing files or folders that match a glob, in name order; only names are read."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(s.getPath().toString() for s in found or [])


def scan_log_hours(spark: SparkSession, root: str, streams: Sequence[str], days: Sequence[str] | None = None, hours: Sequence[str] | None = None) -> DataFrame:
    """Lines of the gzip text files under ``root/stream/yyyy/MM/dd/HH``: stream, day, hour, line.

    Only folders of the chosen days ('yyyy/MM/dd') and hours ('HH') are listed and opened; those
    that don't exist are passed over. Null chooses all.
    """
    paths = [p for s in streams for d in days or [DAY] for h in hours or ["[0-9][0-9]"] for p in matching_paths(spark, f"{root.rstrip('/')}/{s}/{d}/{h}")]
    if not paths:
        return spark.createDataFrame([], "stream string, day string, hour string, line string")
    folder = r"([^/]+)/(\d{4}/\d\d/\d\d)/(\d\d)/[^/]*$"
    place = [F.regexp_extract("_metadata.file_path", folder, i + 1).alias(c) for i, c in enumerate(("stream", "day", "hour"))]
    return spark.read.text(paths).select(*place, F.col("value").alias("line"))


def scan_days(spark: SparkSession, root: str, family: str, schema: T.StructType, begin: str | None = None, before: str | None = None, exclude: Sequence[str] = ()) -> DataFrame:
    """Rows under ``root/yyyy/MM/dd/family`` for the days from ``begin`` on and before ``before`` ('yyyy-MM-dd').

    Days in ``exclude``, known to be bad, are passed over; so are days without a folder.
    """
    chosen = []
    for path in matching_paths(spark, f"{root.rstrip('/')}/{DAY}/{family}"):
        day = "-".join(path.split("/")[-4:-1])
        if (begin is None or day >= begin) and (before is None or day < before) and day not in exclude:
            chosen.append(path)
    return spark.read.schema(schema).parquet(*chosen) if chosen else spark.createDataFrame([], schema)


def read_delivered_csv(spark: SparkSession, pattern: str, required: Sequence[str] = ()) -> DataFrame:
    """Header CSV files whose columns may stand in a different order in each file, as text columns.

    Files are read together when their headers are equal. A file without one of the ``required``
    columns fails the read and is named.
    """
    by_header: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for path in matching_paths(spark, pattern):
        line = spark.read.text(path).filter(F.col("_metadata.file_block_start") == 0).first()
        header = tuple(next(csv.reader([line.value]))) if line else ()
        if missing := [c for c in required if c not in header]:
            raise ValueError(f"{path} lacks required columns: {', '.join(missing)}")
        by_header[header].append(path)
    if not by_header:
        raise FileNotFoundError(pattern)
    parts = [spark.read.option("header", True).schema(T.StructType([T.StructField(c, T.StringType()) for c in header])).csv(paths) for header, paths in by_header.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out
