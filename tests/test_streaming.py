"""Streaming jobs against their batch definitions."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from tallyline.plans import event_log as ev
from tallyline.plans import topics as tp
from tallyline.schemas import INVOICE_EVENT, ITEM_EVENT, ITEM_FIELDS
from tallyline.sources.stored import StateFile
from tallyline.sources.topics import read_topic_stream
from tallyline.streaming import counts, document_state, late_records, sinks
from tests.helpers import assert_same, duck, spark_rows, tables_dir


def test_stored_records_and_documents_are_packed_densely(spark, tmp_path):
    document_state.materialized_window_state(spark, tables_dir("sf0.001"), str(tmp_path))
    files = [*tmp_path.rglob("recent/**/*.parquet"), *tmp_path.rglob("run=main/**/*.parquet")]
    assert files and {pq.ParquetFile(path).metadata.row_group(0).column(0).compression for path in files} == {"ZSTD"}


def test_first_batch_needs_no_search_for_changed_windows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(document_state, "changed_documents", None)
    tdir = tables_dir("sf0.001")
    got = document_state.materialized_window_state(spark, tdir, str(tmp_path / "job"))
    assert spark_rows(got) == spark_rows(ev.build_documents(*ev.read_change_topics(spark, tdir)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_typed_source_and_counts(spark, scale, tmp_path):
    tdir = tables_dir(scale)
    assert_same(sinks.keyed_stream_source(spark, tdir, work_dir=str(tmp_path / "src")), duck(tdir),
                tp.TYPED_ITEM_RECORDS_SQL)
    assert_same(counts.event_counts_per_minute(spark, tdir, work_dir=str(tmp_path / "cnt")), duck(tdir),
                tp.COUNTS_PER_MINUTE_SQL)


def newest_first(tdir, folder, name, parts):
    """Some of four files that hold a topic, the newest records first and copies at the cuts."""
    rows = pq.read_table(f"{tdir}/{name}.parquet").sort_by([("ts", "descending")])
    size = -(-len(rows) // 4)
    (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    for i in parts:
        path = folder / f"{name}.parquet" / f"part-{i}.parquet"
        pq.write_table(rows.slice(max(0, i * size - 20), size + 20), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_late_files_and_a_restart_leave_the_batch_documents(spark, tmp_path):
    tdir, late = tables_dir("sf0.001"), tmp_path / "late"
    want = spark_rows(ev.build_documents(*ev.read_change_topics(spark, tdir)))
    job = None
    for parts in ([0, 1], [2, 3]):
        for name in ("invoice_events", "item_events"):
            newest_first(tdir, late, name, parts)
        job = document_state.DocumentStateJob(spark, f"{late}/invoice_events.parquet", f"{late}/item_events.parquet",
                                              str(tmp_path / "job"), files_per_batch=1)
        assert job.run() == "main"
    assert spark_rows(job.documents()) == want
    assert job.log_records().select("batch").distinct().count() == 4
    replay = job.run(replay=True)
    published = job.log_records().where(document_state.F.col("run") == replay)
    assert published.count() == sum(want.values()) and published.select("batch").distinct().count() == 1
    assert spark_rows(job.documents(replay)) == want == spark_rows(job.documents("main"))


def test_documents_of_a_single_batch_are_not_shuffled(spark, tmp_path):
    """Records come twice, and some have no key; a second batch brings the search for the latest documents back."""
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    inv, itm = str(tmp_path / "inv"), str(tmp_path / "itm")
    rows = [("p", 0, 0, "k", at, ("k", "c", at, at)), ("p", 0, 1, None, at, ("n", "c", at, at))]
    spark.createDataFrame(rows * 2, INVOICE_EVENT).write.parquet(inv)
    spark.createDataFrame([("c", 0, 0, "k", at, ("i", "k", "first", at))] * 2, ITEM_EVENT).write.parquet(itm)
    job = document_state.DocumentStateJob(spark, inv, itm, str(tmp_path / "job"))
    job.run()
    replay = job.run(replay=True)
    shuffled = lambda docs: "Exchange" in docs._jdf.queryExecution().executedPlan().toString()
    names = lambda docs: [(r.key, [i.name for i in r["items"]]) for r in docs.collect()]
    assert not shuffled(job.documents(replay)) and shuffled(job.documents())
    assert names(job.documents(replay)) == names(job.documents("main")) == names(job.documents()) == [("k", ["first"])]
    spark.createDataFrame([("c", 0, 1, "k", at, ("j", "k", "second", at))], ITEM_EVENT).write.mode("append").parquet(itm)
    job.run()
    assert names(job.documents("main")) == [("k", ["first", "second"])] and shuffled(job.documents("main"))


def test_late_item_moves_an_invoice_to_the_next_window(spark, tmp_path):
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    at = lambda ms: start + dt.timedelta(milliseconds=ms)
    inv, itm = str(tmp_path / "inv"), str(tmp_path / "itm")
    spark.createDataFrame([("p", 0, 0, "k", at(900), ("k", "c", start, start))], INVOICE_EVENT).write.parquet(inv)
    spark.createDataFrame([], ITEM_EVENT).write.parquet(itm)
    job = document_state.DocumentStateJob(spark, inv, itm, str(tmp_path / "job"))
    job.run()
    assert [(r.window_start.microsecond, len(r["items"])) for r in job.documents().collect()] == [(0, 0)]
    spark.createDataFrame([("c", 0, 0, "k", at(1100), ("i", "k", "late", start))], ITEM_EVENT).write.mode("append").parquet(itm)
    job.run()
    assert [(r.window_start.second, [i.name for i in r["items"]]) for r in job.documents().collect()] == [(1, ["late"])]


def test_new_records_need_only_the_days_around_them(spark, tmp_path):
    """An item soon after midnight finds its invoice of the day before, while an older day cannot even be read."""
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    inv, itm = str(tmp_path / "inv"), str(tmp_path / "itm")
    job = document_state.DocumentStateJob(spark, inv, itm, str(tmp_path / "job"), recent_batches=1)
    spark.createDataFrame([], ITEM_EVENT).write.parquet(itm)
    for n, at in enumerate((start, start + dt.timedelta(days=2, milliseconds=-100))):
        spark.createDataFrame([("p", 0, n, f"k{n}", at, (f"k{n}", "c", at, at))], INVOICE_EVENT).write.mode("append").parquet(inv)
        job.run()
    old = list(tmp_path.glob("job/runs/main/records/days/rows/slot=0/day=20454/*.parquet"))
    for path in old:
        path.write_bytes(b"unreadable from here on")
        (path.parent / f".{path.name}.crc").unlink(missing_ok=True)
    after = start + dt.timedelta(days=2, milliseconds=300)
    spark.createDataFrame([("c", 0, 0, "k1", after, ("i", "k1", "late", after))], ITEM_EVENT).write.mode("append").parquet(itm)
    job.run()
    got = {r.key: (r.window_start.day, [i.name for i in r["items"]]) for r in job.documents().collect()}
    assert old and got == {"k0": (1, []), "k1": (3, ["late"])}
    spark.createDataFrame([("c", 0, 1, "k1", after, None), ("c", 0, 2, None, None, ("i", "k1", "late", after))], ITEM_EVENT) \
        .write.mode("append").parquet(itm)
    job.run()  # records without value, key or time change no document
    assert {r.key: (r.window_start.day, [i.name for i in r["items"]]) for r in job.documents().collect()} == got


def test_late_files_lose_nothing(spark, tmp_path):
    """The topic arrives in four files, newest first, one file per micro-batch, with copies across files."""
    tdir, late = tables_dir("sf0.001"), tmp_path / "late"
    for name in ("invoice_events", "item_events"):
        newest_first(tdir, late, name, range(4))
    con = duck(tdir)
    assert_same(sinks.keyed_stream_source(spark, str(late), str(tmp_path / "a"), 1), con, tp.TYPED_ITEM_RECORDS_SQL)
    assert_same(counts.event_counts_per_minute(spark, str(late), str(tmp_path / "b"), 1), con, tp.COUNTS_PER_MINUTE_SQL)
    for _ in range(2):
        got = sinks.keyed_stream_sink(spark, f"{late}/invoice_events.parquet", str(tmp_path / "c"), str(tmp_path / "ck"), 1)
        assert_same(got, con, tp.VALID_INVOICE_RECORDS_SQL)


def in_offset_order(tdir, folder, files):
    """The item topic as a log delivers it, cut into files at any offset, with copies at the cuts."""
    rows = pq.read_table(f"{tdir}/item_events.parquet").sort_by([("offset", "ascending")])
    folder.mkdir(parents=True)
    size = -(-len(rows) // files)
    for i in range(files):
        pq.write_table(rows.slice(max(0, i * size - 20 * (i > 0)), size + 20), folder / f"part-{i:03}.parquet")
        os.utime(folder / f"part-{i:03}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def test_sink_reads_no_earlier_records(spark, tmp_path):
    """Of 50 batches, each knows the earlier ones by one range of offsets for each log partition."""
    topic = in_offset_order(tables_dir("sf0.001"), tmp_path / "topic", 50)
    late = [topic / f"part-{i:03}.parquet" for i in (7, 8, 30)]
    held = [(path, path.read_bytes()) for path in late]
    for path in late:
        path.unlink()
    stream = sinks.typed_records(read_topic_stream(spark, str(topic), ITEM_EVENT, 1), ITEM_FIELDS)
    folder, checkpoint = tmp_path / "out", str(tmp_path / "checkpoint")
    sinks.append_once(stream, str(folder), checkpoint)
    first = {path: path.read_bytes() for path in (folder / "batch=0").glob("*.parquet")}
    for path in first:
        path.write_bytes(b"unreadable while the late files arrive")
        (path.parent / f".{path.name}.crc").unlink(missing_ok=True)
    for path, data in held:
        path.write_bytes(data)
    sinks.append_once(stream, str(folder), checkpoint)
    for path, data in first.items():
        path.write_bytes(data)
    assert len(list(folder.glob("batch=*"))) == 50
    ranges = spark.read.parquet(f"{checkpoint}-offsets/slot=1")
    assert ranges.count() == ranges.select("partition").distinct().count() <= 6
    got = sinks.appended(spark, str(folder), stream).select("partition", "offset", "key", "ts", *ITEM_FIELDS, "valid")
    assert_same(got, duck(tables_dir("sf0.001")), tp.TYPED_ITEM_RECORDS_SQL)


@pytest.mark.parametrize("files", [1, 7])
def test_late_records_do_not_depend_on_batches(spark, tmp_path, files):
    tdir = tables_dir("sf0.001")
    topic = in_offset_order(tdir, tmp_path / "topic", files)
    last = sorted(topic.iterdir())[-1]
    data = last.read_bytes()
    if files > 1:  # the last file arrives after a restart
        last.unlink()
        late_records.mark_late_records(spark, str(topic), str(tmp_path / "job"), files_per_batch=1)
        last.write_bytes(data)
    got = late_records.mark_late_records(spark, str(topic), str(tmp_path / "job"), files_per_batch=1)
    assert_same(got, duck(tdir), tp.LATE_ITEM_RECORDS_SQL)


def test_stored_records_follow_days_and_survive_a_stopped_merge(spark, tmp_path, monkeypatch):
    day = lambda n: dt.datetime(2026, 1, 1 + n % 2, tzinfo=dt.timezone.utc)
    batch = lambda n: document_state.both_topics(
        spark.createDataFrame([("p", 0, n, f"k{n}", day(n), (f"k{n}", "c", day(n), day(n)))], INVOICE_EVENT),
        spark.createDataFrame([], ITEM_EVENT))
    store = document_state.StoredRecords(spark, str(tmp_path), recent=3)
    for n in range(6):
        store.add(batch(n), n)
    with monkeypatch.context() as stopped:
        stopped.setattr(StateFile, "write", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            store.add(batch(6), 6)
    assert sorted(r.offset for r in store.read(5).collect()) == list(range(6))
    counts = []
    for n in range(6, 20):
        store.add(batch(n), n)
        store.add(batch(n), n)  # a repeated batch
        assert sorted(r.offset for r in store.read(n).collect()) == list(range(n + 1))
        counts.append(len(list(tmp_path.rglob("*.parquet"))))
    assert max(counts[5:]) <= 2 * 2 * 4 + 3 * 8
