import pyarrow.parquet as pq
import pytest

from tallyline.streaming import live_tables
from tests.helpers import assert_same, duck, tables_dir

CASES = [
    (live_tables.live_table_sync, live_tables.LIVE_ROWS_SQL),
    (live_tables.current_invoice_documents, live_tables.CURRENT_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, scale, job, sql):
    tdir = tables_dir(scale)
    assert_same(job(spark, tdir), duck(tdir), sql)


def test_newest_records_first_and_a_restart_change_nothing(spark, tmp_path):
    tdir = tables_dir("sf0.001")
    topics = {t: str(tmp_path / t) for t in ("invoice_events", "item_events", "deletion_events")}
    home = str(tmp_path / "live")
    for part in ("ts >= '2026-02-15'", "ts < '2026-02-15'"):
        for table, folder in topics.items():
            spark.read.parquet(f"{tdir}/{table}.parquet").where(part).repartition(2).write.mode("append").parquet(folder)
        live_tables.LiveTables(spark, home).sync(*topics.values(), max_files_per_trigger=1)
    assert_same(live_tables.LiveTables(spark, home).rows(), duck(tdir), live_tables.LIVE_ROWS_SQL)


def test_changed_invoice_leaves_the_items_files(spark, tmp_path):
    """The rows are made up for the test."""
    live = live_tables.LiveTables(spark, str(tmp_path), buckets=1)

    def merge(*rows):
        live.merge(spark.createDataFrame([(table, id, (owner, name, code, None, None), (None, None, 0, place), None)
                                          for place, table, id, owner, name, code in rows], live_tables.STORED_ROW))

    merge((1, "invoice", "a", None, None, "old"), (1, "invoice_item", "i", "a", "nail", None))
    before = set(tmp_path.rglob("rows/**/*.parquet"))
    merge((2, "invoice", "a", None, None, "new"))
    written = [pq.ParquetFile(path).read(["table_name"])["table_name"].to_pylist() for path in set(tmp_path.rglob("rows/**/*.parquet")) - before]
    assert {table for tables in written for table in tables} == {"invoice", None}
    assert sorted((r.id, r.code) for r in live.rows().collect()) == [("a", "new"), ("i", None)]


def test_documents_are_built_with_one_shuffle(spark, tmp_path):
    live = live_tables.synced_tables(spark, tables_dir("sf0.001"), str(tmp_path))
    plan = live._documents([0, 1])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
