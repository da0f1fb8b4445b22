"""Send times, retention and visits: SQL over the sample tables, and small made-up examples."""

import os

import pytest

from dwellwise.operators import notifications as noti
from dwellwise.operators.visits import visits


MINUTE = 60_000
TEN = 1_790_000_000_000 // 86_400_000 * 86_400_000 + 10 * 60 * MINUTE  # 10:00 UTC, 15:30 local


def test_an_open_answers_the_latest_show(spark):
    shows, opens = [0, 60, 60], [65, 80, 60 + 24 * 60, 60 + 24 * 60 + 1]
    rows = [("u", "a-1", f"Notification {n}", TEN + m * MINUTE) for n, times in (("Shown", shows), ("Opened", opens)) for m in times]
    rows += [("u", "b-1", "Notification Opened", TEN), (None, "a-1", "Notification Shown", TEN), ("u", "a-1", "notification shown", TEN + MINUTE)]
    frame = spark.createDataFrame(rows, "deviceId string, hashId string, eventName string, eventTimestamp long")
    assert [tuple(r) for r in noti.send_time_report(frame).orderBy("hour").collect()] == [(15, 1, 0, 0.0, None), (16, 1, 1, 1.0, 300.0)]


@pytest.mark.parametrize("slot", [1, 10, 1000])
def test_busy_pair_is_matched_across_slots(spark, slot):
    given, asked = [3, 9, 11, 40, 41], [1, 3, 8, 10, 12, 39, 40, 60, 90]
    frames = [spark.createDataFrame([("k", t) for t in times], "k string, t long") for times in (asked, given)]
    got = {r.t: r.matched for r in noti.match_latest(*frames, ["k"], "t", 30, slot).collect()}
    assert got == {3: 3, 8: 3, 10: 9, 12: 11, 39: 11, 40: 40, 60: 41}


def test_visits_end_after_a_gap(spark):
    rows = [("u", f"a-{m}", "Notification Opened" if m in (0, 61) else "x", TEN + m * MINUTE) for m in (0, 30, 61, 61)] + [("v", None, "x", TEN)]
    frame = spark.createDataFrame(rows, "deviceId string, hashId string, eventName string, eventTimestamp long")
    got = [(r.deviceId, r.events, r["items"], r.from_notification, (r.session_end - r.session_start).seconds) for r in visits(frame).orderBy("deviceId", "session_start").collect()]
    assert got == [("u", 2, 1, True, 1800), ("u", 2, 1, True, 0), ("v", 1, 0, False, 0)]


def test_visits_go_on_over_hours_and_end_after_the_gap(spark):
    from dwellwise.operators.visits import visits

    minutes = [0, 25, 50, 61, 90, 119, 120, 151, 300]  # the gap before 151 is the first one of more than 30 minutes
    start = 1_790_000_000_000 // 3_600_000 * 3_600_000
    events = spark.createDataFrame([("u", f"i{m % 2}-1", "Notification Opened" if m in (61, 151) else "View", start + m * 60_000) for m in minutes],
                                   "deviceId string, hashId string, eventName string, eventTimestamp long")
    got = sorted((r.events, r["items"], r.from_notification) for r in visits(events).collect())
    assert got == [(1, 1, False), (1, 1, True), (7, 2, False)]


def test_digest_tells_nulls_apart_and_equals_zeros(spark):
    from dwellwise.functions.columns import row_digest

    rows = spark.createDataFrame([("a", None, 0.0), (None, "a", 0.0), ("a", None, -0.0), ("a", "", 0.0)], "x string, y string, z double")
    a, b, c, d = (r[0] for r in rows.select(row_digest(rows, rows.columns)).collect())
    assert a == c and len({bytes(v) for v in (a, b, d)}) == 3
