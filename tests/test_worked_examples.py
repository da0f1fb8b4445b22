"""Small hand-worked cases for the operators, on rows the tests build themselves."""

import math

import pytest
from pyspark.sql import functions as F

from dwellwise.functions import columns as X
from dwellwise.operators import affinity as aff
from dwellwise.operators import interactions as inter
from dwellwise.operators import segments as seg
from dwellwise.operators import vectors as vec
from dwellwise.sources import raw_logs

AS_OF = "2026-11-01"


def test_popularity_prior_and_engagement(spark):
    pairs = spark.createDataFrame([("a", "i", 1.0), ("b", "i", 1.0), ("c", "i", 1.0), ("d", "i", 50.0)],
                                  "deviceId string, hashId string, overallTimeSpent double")
    pop = inter.item_popularity(pairs).first()
    assert pop.mean_dwell == pytest.approx(12.0)
    kept = inter.engaged_views(pairs).collect()
    assert [r.deviceId for r in kept] == ["d"]


def test_idf_can_be_negative(spark):
    rows = [("u1", "x")] + [(f"v{k}", "y") for k in range(4)]
    engaged = spark.createDataFrame(rows, "deviceId string, hashId string")
    got = {r.hashId: r.idf for r in inter.item_idf(engaged).collect()}
    assert got["x"] == pytest.approx(math.log(2)) and got["y"] == pytest.approx(-math.log(2))


def test_notification_shown_is_raised_to_opened(spark):
    # made-up notification rows for the test
    rows = [("u", "i-1", "Notification Shown", "TIDINGS", "en", 1, 0)] + [("u", "i-2", "Notification Opened", "TIDINGS", "en", 0, 1)] * 3
    other = spark.createDataFrame(rows, "deviceId string, hashId string, eventName string, appName string, tenant string, "
                                        "notificationShown int, notificationOpened int").withColumn("overallTimeSpent", F.lit(None).cast("double"))
    r = inter.notification_interactions(other).first()
    assert (r.hashId, r.notiShown, r.notiOpened) == ("i", 3, 3)


def test_tenant_and_app_modes_with_nulls(spark):
    df = spark.createDataFrame([(None, None), ("Hindi", "lite"), ("en", "TIDINGS")], "tenant string, appName string")
    got = df.select(X.is_hindi("tenant"), X.is_english("tenant"), X.app_excluding_siblings("appName"), X.app_allowed("appName")).collect()
    assert tuple(got[0]) == (False, False, False, True)
    assert tuple(got[1]) == (True, False, False, False)
    assert tuple(got[2]) == (False, True, True, True)


def test_raw_view_time_bounds(spark):
    # made-up raw log lines for the test, one of them truncated
    lines = [
        '{"batch":[{"event":"TimeSpent-Front","properties":{"deviceId":"d","hashId":"a-1","timeSpent":-1}},'
        '{"event":"TimeSpent-Front","properties":{"deviceId":"d","hashId":"b-1","timeSpent":"0"}},'
        '{"event":"timespent-front","properties":{"deviceId":"d","hashId":"c-1","timeSpent":100}},'
        '{"event":"TimeSpent-Front","properties":{"deviceId":"d","hashId":"e-1","timeSpent":"101"}},'
        '{"event":"TimeSpent-Front","properties":{"deviceId":"","hashId":"f-1","timeSpent":"5"}}]}',
        '{"batch":[{"event":"TimeSpent-Front","properties":{"deviceId":"d","hashId":"g-1","timeSpent":"7"',
        '{"events":[]}',
    ]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    parsed = raw_logs.parse_view_lines(df)
    assert raw_logs.bad_line_count(parsed) == 2
    got = {r.hashId: r.timeSpent for r in raw_logs.view_interactions_from_lines(df).collect()}
    assert got == {"b": 0, "c": 100}


def test_epoch_labels_and_calendar(spark):
    df = spark.createDataFrame([(1700000000,), (1700000000000,), (None,)], "t long")
    got = [tuple(r) for r in df.select(X.epoch_day_label("t"), X.epoch_month_label("t")).collect()]
    assert got == [("2023/11/14", "2023/11"), ("2023/11/14", "2023/11"), ("1970/01/01", "1970/01")]
    # Friday, Saturday and Sunday local noon
    days = spark.createDataFrame([("2026-10-30 06:30:00",), ("2026-10-31 06:30:00",), ("2026-11-01 06:30:00",)], "ts string")
    cal = X.calendar_columns(F.col("ts").cast("timestamp"))
    assert [r.w for r in days.select(cal["weekend"].alias("w")).collect()] == [1, 1, 0]


def test_feed_labels_and_durations(spark):
    df = spark.createDataFrame([("TimeSpent-Front", "my feed"), ("TimeSpent-Front", "MY FEED"), ("TimeSpent-Front", "unknown"),
                                ("Deck Card View", "My Feed"), ("TimeSpent-Front", "Bookmarks"), ("TimeSpent-Front", None)],
                               "e string, f string")
    assert [r.x for r in df.select(X.feed_label("e", "f").alias("x")).collect()] == ["My Feed", "Others", "Unknown", "Deck", "Bookmarks", "Unknown"]
    lengths = spark.createDataFrame([("1:30",), ("45",), ("  ",), (None,), ("a:10",)], "v string")
    assert [r.s for r in lengths.select(X.duration_seconds("v").alias("s")).collect()] == [90.0, 45.0, None, None, None]


def test_category_cleaning_law(spark):
    df = spark.createDataFrame([("Start-Up",), ("start_up",), ("START UP",), ("Tech, bollywood",)], "c string")
    got = [r.p for r in df.select(X.clean_category_pieces("c").alias("p")).collect()]
    assert got[0] == got[1] == got[2] == ["startup"]
    assert got[3] == ["technology", "entertainment"]


def test_deviation_vectors(spark):
    items = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 1.0]), ("c", [1.0, 1.0])], "hid string, vector array<double>")
    pairs = spark.createDataFrame([("u", "a", 2.0), ("u", "b", 4.0), ("u", "c", 10.0), ("w", "a", 2.0), ("w", "b", 6.0)],
                                  "deviceId string, hashId string, ts double")
    medians = spark.createDataFrame([("u", 4.0), ("w", 4.0)], "deviceId string, m double")
    got = {r.deviceId: r.vector for r in vec.deviation_user_vectors(pairs, items, medians).collect()}
    assert got["u"] == pytest.approx([1.0, 1.5]) and got["w"] == pytest.approx([-2.0, 2.0])


def test_composite_and_stability(spark):
    profile = spark.createDataFrame([("u", "sports", "Y", 0.4, 0.8)], "deviceid string, category string, cohort string, rank_ts double, rank_views double")
    depth = spark.createDataFrame([("u", "sports", 0.8)], "deviceId string, category string, score double")
    r = aff.composite_scores(profile, depth).first()
    assert (r.Mean, r.Product, r.RMS) == pytest.approx((0.7, 0.48, 0.707107), abs=1e-6)
    stats = spark.createDataFrame([("u", str(k), float(m), float(s)) for k, (m, s) in enumerate([(8, 0), (8, 1), (3, 0), (3, 1), (5, 0), (5, 1)])],
                                  "deviceid string, category string, mean double, std double")
    labels = [r.label for r in seg.stability_labels(stats).orderBy("category").collect()]
    assert labels == [3, 2, -2, -1, 1, 0]


def test_consistency_gaps(spark):
    sums = spark.createDataFrame([("u", "a", 10, 8, 5), ("u", "b", 10, 5, 2), ("u", "c", 0, 3, 3)],
                                 "deviceid string, category string, b1 long, b2 long, b3 long")
    assert [r.category for r in seg.consistent_interests(sums).collect()] == ["a"]
