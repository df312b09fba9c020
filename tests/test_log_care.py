import pytest
from pyspark.sql import functions as F

from tallyline.plans import erasure, join_bounds
from tallyline.sources.stored import PartTable
from tests.helpers import assert_same, duck, tables_dir

CASES = [
    (join_bounds.join_bound_tradeoff, join_bounds.JOIN_BOUND_TRADEOFF_SQL),
    (erasure.purge_deleted_invoices, erasure.REMAINING_RECORDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, scale, job, sql):
    tdir = tables_dir(scale)
    assert_same(job(spark, tdir), duck(tdir), sql)


def test_bounds_without_records_have_rows(spark):
    none = spark.createDataFrame([], "key string, ms long, version timestamp")
    assert [tuple(r) for r in join_bounds.count_pairs(none, none, (100, 500)).collect()] == [(100, 0, 0, 0), (500, 0, 0, 0)]


def log_of_three_days(spark, folder):
    """A log made up for the test: invoice x has all of day 0, part of day 1 and nothing of day 2."""
    rows = [(0, "x"), (0, "x"), (1, "x"), (1, "y"), (1, None), (2, "y")]
    log = spark.createDataFrame([(k, d * 86400) for d, k in rows], "key string, s long").select("key", F.timestamp_seconds("s").alias("ts"))
    return erasure.stored_log(spark, log, folder)


def every_stored_key(spark, folder):
    return {r.key for r in spark.read.parquet(f"{folder}/rows").select("key").collect()}


def test_erasure_leaves_no_trace_and_spares_other_days(spark, tmp_path):
    folder, gone = str(tmp_path / "log"), spark.createDataFrame([("x",)], "invoice_id string")
    log = log_of_three_days(spark, folder)
    assert erasure.erase(log, F.col("key"), gone) == [0, 1]
    assert sorted((r.day, r.key or "") for r in log.read().collect()) == [(1, ""), (1, "y"), (2, "y")]
    assert "x" not in every_stored_key(spark, folder)
    assert erasure.erase(log, F.col("key"), gone) == []


def test_stopped_erasure_is_finished(spark, tmp_path, monkeypatch):
    folder, gone = str(tmp_path / "log"), spark.createDataFrame([("x",)], "invoice_id string")
    log, replace = log_of_three_days(spark, folder), PartTable.replace

    def stop_at_second(self, rows, parts, note=None):
        if note is None:
            raise InterruptedError
        replace(self, rows, parts, note)

    monkeypatch.setattr(PartTable, "replace", stop_at_second)
    with pytest.raises(InterruptedError):
        erasure.erase(log, F.col("key"), gone)
    assert log.read().count() == 3 and "x" in every_stored_key(spark, folder)
    monkeypatch.undo()
    erasure.erase(log, F.col("key"), gone)
    assert log.read().count() == 3 and "x" not in every_stored_key(spark, folder)
