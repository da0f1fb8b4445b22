"""User samples, cohort filters and sums over a spread order, on small made-up tables."""

import numpy as np
from pyspark.sql import functions as F

from dwellwise.functions.columns import month_diff
from dwellwise.functions.ranking import grouped_quantiles, sums_before
from dwellwise.operators.segments import sample_users


def test_sample_leaves_out_and_adds_users(spark):
    users = spark.range(1000).select(F.concat(F.lit("u"), F.col("id").cast("string")).alias("deviceid"))
    first = sample_users(users, users, 100)
    drawn = {r.deviceid for r in first.collect()}
    assert len(drawn) == 100 and drawn == {r.deviceid for r in sample_users(users.repartition(7), users, 100).collect()}
    wanted = spark.createDataFrame([("u1",), ("u2",), ("nobody",)], "deviceid string")
    again = sample_users(users, users, 100, exclude=first, forced=wanted).collect()
    assert not drawn & {r.deviceid for r in again if not r.forced} and sum(not r.forced for r in again) == 100
    assert {"u1", "u2"} <= {r.deviceid for r in again} and "nobody" not in {r.deviceid for r in again}
    assert 150 < sample_users(users, users, fraction=0.2).count() < 250
    assert sample_users(users, users, 5000).count() == 1000


def test_month_diff(spark):
    day = 86_400_000
    assert spark.range(1).select(month_diff(F.lit(75 * day), F.lit(30 * day))).first()[0] == 1.5


def test_sums_and_quantiles_of_a_large_group(spark):
    rng = np.random.default_rng(5)
    values = np.round(rng.normal(size=3000), 2)
    rows = [("hot", float(v)) for v in values] + [("one", 4.0), ("two", 1.0), ("two", 2.0), ("none", None)]
    frame = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.a, r.b) for r in grouped_quantiles(frame, ["k"], "v", {"a": 0.3, "b": 0.5}).collect()}
    assert np.allclose(got.pop("hot"), np.quantile(values, [0.3, 0.5])) and got == {"one": (4.0, 4.0), "two": (1.3, 1.5)}
    numbers = spark.range(500).withColumn("n", F.col("id") % 7)
    sums = sums_before(numbers.repartition(9), [F.col("id").desc()], ["n"]).collect()
    assert all(r.n_before == sum(i % 7 for i in range(r.id + 1, 500)) for r in sums)
