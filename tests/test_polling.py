"""Polls of a small source that changes with time; its rows are made up for the test."""

import datetime as dt

import pytest

from tallyline.plans import polling
from tallyline.session import list_folder, new_run_dir

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
HOURS = [T0 + dt.timedelta(hours=n) for n in range(1, 7)]
VERSIONS = [("a", "A1", 10, 80), ("a", "A2", 80, 90), ("a", "A3", 90, 10_000), ("b", "B1", 60, 10_000), ("c", "C1", 250, 10_000)]
EXPECTED = [(1, "a", "A1"), (1, "b", "B1"), (2, "a", "A3"), (5, "c", "C1")]


@pytest.fixture
def source_at(spark):
    minute = lambda n: T0 + dt.timedelta(minutes=n)

    def at(time):
        now = [(i, code, minute(start)) for i, code, start, end in VERSIONS if minute(start) <= time < minute(end)]
        invoices = spark.createDataFrame(now, "id string, code string, last_updated_at timestamp")
        items = spark.createDataFrame([(f"{i}-item", i, None, t) for i, _, t in now],
                                      "id string, invoice_id string, name string, last_updated_at timestamp")
        return invoices, items

    return at


def _records(spark, home):
    rows = polling.polled_records(spark, home).orderBy("poll_time", "key").collect()
    hour = lambda r: HOURS.index(r.poll_time.astimezone(dt.timezone.utc)) + 1
    invoices = [(hour(r), r.key, r.code) for r in rows if r.code]
    assert [(hour(r), r.key, r.id) for r in rows if not r.code] == [(n, key, f"{key}-item") for n, key, _ in invoices]
    return invoices


def test_each_poll_goes_on_from_the_last(spark, source_at):
    home = new_run_dir(spark, "polls")
    polling.keep_polling(spark, source_at, HOURS[:3], home)
    state = sorted(list_folder(spark, f"{home}/state"))
    polling.keep_polling(spark, source_at, HOURS, home)
    assert _records(spark, home) == EXPECTED
    assert sorted(list_folder(spark, f"{home}/state")) == state
    assert len([n for n in list_folder(spark, f"{home}/topics/source-mysql-invoice") if n.startswith("range=")]) == 3


@pytest.mark.parametrize("stop", [1, 2, 3, 4, 5, 6])
def test_a_stopped_poll_is_repeated(spark, source_at, monkeypatch, stop):
    home, store_mark, calls = new_run_dir(spark, "stopped-polls"), polling.MarkStore.store_mark, []

    def fails_once(self, *args):
        calls.append(args)
        if len(calls) == stop:
            raise RuntimeError("stopped between the records and their mark")
        return store_mark(self, *args)

    monkeypatch.setattr(polling.MarkStore, "store_mark", fails_once)
    with pytest.raises(RuntimeError):
        polling.keep_polling(spark, source_at, HOURS, home)
    polling.keep_polling(spark, source_at, HOURS, home)
    assert _records(spark, home) == EXPECTED


def test_no_change_at_all_leaves_no_topic(spark, source_at):
    home = new_run_dir(spark, "idle-polls")
    polling.keep_polling(spark, source_at, [T0, T0 + dt.timedelta(minutes=5)], home)
    assert list_folder(spark, f"{home}/topics") is None
    assert polling.polled_records(spark, home).count() == 0
