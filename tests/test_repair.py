import pytest
from pyspark.sql import functions as F

from tallyline.plans import repair
from tallyline.sources.tables import read_table
from tallyline.streaming.live_tables import LiveTables
from tests.helpers import assert_same, duck, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lost_rows_match_sql_statement(spark, scale):
    tdir = tables_dir(scale)
    assert_same(repair.undo_deletions(spark, tdir), duck(tdir), repair.LOST_ROWS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repair_matches_sql_statement_and_lasts(spark, scale, tmp_path):
    tdir, home = tables_dir(scale), str(tmp_path / "copies")
    assert_same(repair.sync_repair(spark, tdir, home=home), duck(tdir), repair.COPY_DIFFERENCES_SQL)
    live = LiveTables(spark, home)
    source = repair.source_rows(read_table(spark, tdir, "invoice"), read_table(spark, tdir, "invoice_item"))
    assert repair.differences(source, live.rows()).count() == 0
    old = spark.read.parquet(f"{tdir}/deletion_events.parquet").where(F.col("value.deleted_at") < repair.SNAPSHOT_TIME)
    live.merge(repair.source_changes(*[read_table(spark, tdir, t) for t in ("invoice_events", "item_events")], old))
    assert repair.differences(source, live.rows()).count() == 0
