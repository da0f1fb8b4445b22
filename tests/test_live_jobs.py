"""Live jobs count late rows and malformed lines, and a restart gives the same result."""

import json

from dwellwise.session import fresh_dir
from dwellwise.streaming import live

DAY_MS = 86_400_000


def _land(spark, landing, stream, lines):
    rows = [(stream, "2026/10/20", "05", line) for line in lines]
    cols = "stream string, day string, hour string, line string"
    spark.createDataFrame(rows, cols).select(*live.RAW_LINES_SCHEMA.names).coalesce(1).write.mode("append").parquet(landing)


def _opened(day, name="Notification Opened", **more):
    # Made up for the test, like every line below.
    return json.dumps({"device_id": "u", "hashId": "a-1", "event_name": name, "at": day * DAY_MS, "short_time": 2.5} | more)


def test_late_and_untimed_notifications_count(spark):
    base = fresh_dir(spark, "late")
    run = lambda: {(r.day and r.day.day, r.notiOpened, r.notiShown) for r in live.live_notification_interactions(spark, f"{base}/in", f"{base}/out", f"{base}/ckpt").collect()}
    _land(spark, f"{base}/in", "notifications", [_opened(20), _opened(20, "Notification Shown"), "{cut off"])
    assert run() == {(21, 1, 1)}
    _land(spark, f"{base}/in", "notifications", [_opened(5), _opened(20), _opened(20, at=None)])
    assert run() == run() == {(21, 2, 2), (6, 1, 1), (None, 1, 1)}
    assert [r.lines for r in live.malformed_counts(spark, f"{base}/out").collect()] == [1]


def test_item_stats_replace_stored_dwell_once(spark):
    base = fresh_dir(spark, "stats")
    history = spark.createDataFrame([("u", "a", 90.0), ("v", "a", 10.0)], "deviceId string, hashId string, overallTimeSpent double")
    items = spark.createDataFrame([("a",), ("b",)], "hashId string")
    view = lambda t: json.dumps({"batch": [{"event": "TimeSpent-Front", "properties": {"deviceId": "u", "hashId": "a-1", "timeSpent": str(t)}}]})
    run = lambda: {r.hashId: (r.pairs, r.dwell_sum) for r in live.live_item_stats(spark, f"{base}/in", history, items, f"{base}/out", f"{base}/ckpt").collect()}
    _land(spark, f"{base}/in", "views", [view(30), view(20)])
    assert run() == {"a": (2, 40.0), "b": (0, 0.0)}
    _land(spark, f"{base}/in", "views", [view(25)])
    assert run() == run() == {"a": (2, 40.0), "b": (0, 0.0)}
