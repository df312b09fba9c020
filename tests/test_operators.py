"""Operators on small hand-built rows, against plain Python versions of the same rules."""

import datetime as dt

from pyspark.sql import functions as F

from tallyline.functions.columns import array_append_item, array_first_item, item_struct
from tallyline.operators.fold import changelog_versions
from tallyline.operators.ordering import max_of_earlier
from tallyline.operators.sessions import gap_sessions

T0 = dt.datetime(2026, 1, 1, 22, 0, 0)


def _t(minutes, seconds=0):
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


def test_gap_sessions_boundaries(spark):
    rows = [
        ("a", _t(0), 0, 1), ("a", _t(60), 0, 2),            # exactly one hour: same session
        ("a", _t(120, 1), 0, 3),                            # one hour and a second: new session
        ("a", _t(170), 0, 4), ("a", _t(170), 1, 5),         # same time twice, crosses midnight next
        ("a", _t(230), 0, 6),                               # after midnight, within the hour
        ("b", _t(5), 0, 7),                                 # a lone record
    ]
    df = spark.createDataFrame(rows, "key string, ts timestamp, partition int, offset long")
    got = sorted((r.key, r.session_start, r.session_end, r.records)
                 for r in gap_sessions(df, gap_seconds=3600).collect())
    assert got == [("a", _t(0), _t(60), 2), ("a", _t(120, 1), _t(230), 4), ("b", _t(5), _t(5), 1)]


def test_max_of_earlier_across_chunks(spark):
    ts = [5, 3, 9, 1, 7, 2, 8, 4]
    rows = [(p, o, T0 + dt.timedelta(seconds=s)) for p in (0, 1) for o, s in enumerate(ts)]
    df = spark.createDataFrame(rows, "partition int, offset long, ts timestamp")
    got = {(r.partition, r.offset): r.stream_time
           for r in max_of_earlier(df, ["partition"], "offset", "ts", "stream_time", chunk_size=3).collect()}
    for p in (0, 1):
        for o in range(len(ts)):
            want = T0 + dt.timedelta(seconds=max(ts[:o])) if o else None
            assert got[(p, o)] == want


def test_item_list_helpers(spark):
    df = spark.createDataFrame([(0, None), (1, []), (2, [("a", None)]), (3, [("a", "x"), ("a", "y")])],
                               "n int, items array<struct<id string, name string>>")
    got = df.select(array_first_item("items"), array_append_item("items", item_struct("n", "n").cast("struct<id string, name string>"))) \
        .orderBy("n").collect()
    assert [r[0] and tuple(r[0]) for r in got] == [None, None, ("a", None), ("a", "x")]
    assert [[tuple(i) for i in r[1]] for r in got] == [
        [("0", "0")], [("1", "1")], [("a", None), ("2", "2")], [("a", "x"), ("a", "y"), ("3", "3")]]


def test_versions_of_one_window_spread_over_tasks(spark):
    start, value = _t(0), ("inv", "code", _t(0), _t(0))
    rows = [("k", start, 0, i, start, value, 0 if i % 3 else None, i if i % 3 else None, start if i % 3 else None,
             (f"item {i}",), start + dt.timedelta(milliseconds=i)) for i in range(40)]
    joined = spark.createDataFrame(rows, "key string, window_start timestamp, p_partition int, p_offset long, p_ts timestamp, "
                                         "p_value struct<id string, code string, created_at timestamp, last_updated_at timestamp>, "
                                         "c_partition int, c_offset long, c_ts timestamp, c_value struct<name string>, join_ts timestamp")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        got = changelog_versions(joined, ["key", "window_start"]).collect()
        blocks = changelog_versions(joined, ["key", "window_start"], block_rows=4).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(setting, before)
    expected = [(v, [f"item {i}" for i in range(v) if i % 3]) for v in range(1, 41)]
    assert sorted((r.version, [x.name for x in r["items"]]) for r in got) == expected
    assert sorted((r.version, [x.name for x in r["items"]]) for r in blocks) == expected
    assert len({r.task for r in blocks}) > 1
