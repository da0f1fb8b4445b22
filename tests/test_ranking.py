"""The distributed ranking helpers equal Spark's window functions, also with one hot key."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from dwellwise.functions.ranking import grouped_percent_rank, positions


def _rows(spark):
    # made-up rows: key "hot" holds 3,000 of 4,000 rows, with repeated and null values
    data = [("hot" if i < 3000 else f"k{i % 7}", None if i % 97 == 0 else float((i * 37) % 211)) for i in range(4000)]
    return spark.createDataFrame(data, "key string, v double").withColumn("id", F.monotonically_increasing_id())


def test_percent_rank_matches_window(spark):
    rows = _rows(spark)
    ours = grouped_percent_rank(rows, ["key"], "v", "pr").select("id", "pr")
    theirs = rows.select("id", F.percent_rank().over(Window.partitionBy("key").orderBy(F.col("v").asc_nulls_first())).alias("pr"))
    a = {r.id: r.pr for r in ours.collect()}
    b = {r.id: r.pr for r in theirs.collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-12 for k in a)


def test_positions_match_row_number(spark):
    rows = _rows(spark)
    order = [F.col("v").asc_nulls_first(), F.col("id")]
    ours = {r.id: r.pos for r in positions(rows, ["key"], order).select("id", "pos").collect()}
    theirs = {r.id: r.pos for r in rows.select("id", F.row_number().over(Window.partitionBy("key").orderBy(*order)).alias("pos")).collect()}
    assert ours == theirs
