"""Jobs that load delivered files, on small made-up deliveries."""

import datetime as dt
import gzip

import pytest

from dwellwise.plans import ingestion
from dwellwise.sources import folders, sinks
from dwellwise.sources.tables import SCHEMAS


def put(root, name, *lines):
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    with gzip.open(path, "wt") as f:
        f.write("".join(f"{x}\n" for x in lines))


VIEW = '{"batch":[{"event":"TimeSpent-Front","properties":{"deviceId":"u%s","hashId":"a-1","timeSpent":%s}}]}'


def test_reloads_only_the_hours_it_reads(spark, tmp_path):
    logs, table, bad = tmp_path / "logs", f"events_{tmp_path.name}", str(tmp_path / "bad")
    put(logs, "views/2026/10/30/05/a.gz", VIEW % (1, 5), VIEW % (1, '" 5"'), "{broken", '{"batch":{}}', '["a"]')
    put(logs, "views/2026/10/30/06/a.gz", VIEW % (2, '"7.5"'), VIEW % (2, "true"), '{"batch":[null, {}]}')
    put(logs, "views/2026/10/31/05/a.gz", VIEW % (3, '""'))
    put(logs, "notifications/2026/10/30/05/a.gz", '{"device_id":"u4","event_name":"x","noti_shown":2,"at":"17"}', "12")
    load = lambda **kw: ingestion.ingest_raw_logs(spark, str(logs), table, bad, path=str(tmp_path / "table"), **kw)

    def rows():
        return [(r.stream[0], r.day[-2:], r.hour, r.deviceId, r.timeSpent, r.notiShown, r.at) for r in spark.table(table).fillna("", ["deviceId"]).collect()]

    load()
    first = [("n", "30", "05", "u4", None, 2, 17), ("v", "30", "05", "u1", None, None, None), ("v", "30", "05", "u1", 5.0, None, None)]
    later = [("v", "30", "06", "", None, None, None)] * 2 + [("v", "30", "06", "u2", None, None, None), ("v", "30", "06", "u2", 7.5, None, None)]
    last = ("v", "31", "05", "u3", None, None, None)
    assert sorted(map(str, rows())) == sorted(map(str, [*first, *later, last]))
    assert spark.read.parquet(bad).count() == 4

    put(logs, "views/2026/10/30/06/a.gz", "{broken")
    put(logs, "views/2026/10/31/05/a.gz", VIEW % (9, 1))
    load(streams=("views",), days=["2026/10/30"], hours=["06", "07"])
    assert sorted(map(str, rows())) == sorted(map(str, [*first, last]))
    assert spark.read.parquet(bad).count() == 5
    spark.sql(f"DROP TABLE {table}")


def test_history_takes_each_day_from_one_root(spark, tmp_path):
    schema = SCHEMAS["search_events"]

    def day(root, date, *rows):
        full = [{"deviceId": u, "eventName": "Search", "eventTimestamp": t, "event_date": dt.date.fromisoformat(date)} for u, t in rows]
        spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in full], schema).write.parquet(f"{tmp_path}/{root}/{date.replace('-', '/')}/search")

    noon = 1_789_300_000_000  # 2026-09-13
    day("old", "2026-09-14", ("a", noon), ("a", noon), ("b", None))
    day("old", "2026-09-15", ("wrong root", noon))
    day("new", "2026-09-14", ("wrong root", noon))
    day("new", "2026-09-15", ("c", noon // 1000), (None, None), (None, None))
    table = f"history_{tmp_path.name}"
    for _ in range(2):
        got = ingestion.rebuild_event_history(spark, f"{tmp_path}/old", f"{tmp_path}/new", table, path=f"{tmp_path}/table")
        assert sorted((r.deviceId or "", str(r.day), r.family) for r in got.collect()) == [("", "2026-09-15", "search"), ("a", "2026-09-13", "search"), ("b", "2026-09-14", "search"), ("c", "2026-09-13", "search")]
    assert {"searchTerm", "overallTimeSpent", "event_date"} <= set(got.columns)
    left = folders.scan_days(spark, f"{tmp_path}/old", "search", schema, exclude=["2026-09-14"])
    assert [r.deviceId for r in left.collect()] == ["wrong root"]
    spark.sql(f"DROP TABLE {table}")


def test_history_is_shuffled_once(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1789000000000)] * 2, "deviceId string, eventTimestamp long")
    rows.write.parquet(f"{tmp_path}/old/2026/09/14/search")
    spark.sparkContext.setJobGroup("history", "history")
    try:
        got = ingestion.rebuild_event_history(spark, f"{tmp_path}/old", f"{tmp_path}/new", "history_shuffled_once", path=f"{tmp_path}/table")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("history") for s in tracker.getJobInfo(job).stageIds}
    ran = [s for s in stages if (i := tracker.getStageInfo(s)) and i.numCompletedTasks]
    assert got.count() == 1 and len(ran) == 5  # a shuffle for each of the four families, and the write
    spark.sql("DROP TABLE history_shuffled_once")


def test_vectors_are_read_by_header_and_added_once(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text('hid,10,2,embed_date\nx,3,0.1,2026-10-01\nx,3,0.1,2026-10-01\ny,,1,2026-10-01\nz,NaN,1,2026-10-02\n')
    (tmp_path / "in" / "b.csv").write_text('"embed_date","2","hid","10"\n2026-10-01,0.1,x,3\n2026-10-01,4e-1,x,3\n,1,"q,1",2\n2026-10-03,word,y,1\n')
    store, bad = str(tmp_path / "store"), str(tmp_path / "bad")
    for _ in range(2):
        got = ingestion.import_vectors(spark, f"{tmp_path}/in/*.csv", store, bad)
        assert sorted((r.hid, r.vector, str(r.embed_date)) for r in got.collect()) == [("q,1", [1.0, 2.0], "None"), ("x", [0.1, 3.0], "2026-10-01"), ("x", [0.4, 3.0], "2026-10-01")]
    assert spark.read.parquet(bad).count() == 6
    (tmp_path / "in" / "c.csv").write_text("hid,2,10\nx,1,1\n")
    with pytest.raises(ValueError, match="c.csv lacks required columns: embed_date"):
        ingestion.import_vectors(spark, f"{tmp_path}/in/*.csv", store, bad)


def test_named_tables(spark, tmp_path):
    table, frame = f"named_{tmp_path.name}", spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string")
    for mode, rows in (("overwrite", 2), ("append", 4), ("overwrite", 2)):
        assert sinks.save_table(frame, table, mode, ("part",), str(tmp_path / "t")).count() == rows
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(1, "a"), (2, "b")]
    spark.sql(f"DROP TABLE {table}")
