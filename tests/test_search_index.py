from collections import Counter
from datetime import datetime

import pytest
import regex

from tallyline.functions.text import normal_name
from tallyline.streaming import live_tables, search_index
from tests.helpers import duck, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_entries_equal_a_plain_count(spark, scale):
    tdir, want = tables_dir(scale), Counter()
    for id, code, items, *_ in duck(tdir).execute(live_tables.CURRENT_DOCUMENTS_SQL).fetchall():
        for text in [code, *[i["name"] for i in items]]:
            want.update((word, id) for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", normal_name(text)))
    got = {(r.word, r.invoice_id): r.hits for r in search_index.invoice_search_index(spark, tdir).collect()}
    assert got == want


def test_changes_and_deletions_reach_the_index(spark, tmp_path):
    """The invoices are made up for the test."""
    topics = [str(tmp_path / t) for t in ("invoices", "items", "deletions")]
    kinds = ("struct<id:string,code:string,created_at:timestamp,last_updated_at:timestamp>",
             "struct<id:string,invoice_id:string,name:string,last_updated_at:timestamp>",
             "struct<table_name:string,id:string,deleted_at:timestamp>")

    def publish(offset, *values):
        for folder, kind, rows in zip(topics, kinds, values):
            spark.createDataFrame([("t", 0, offset + i, "k", v) for i, v in enumerate(rows)],
                                  f"topic string, partition int, offset long, key string, value {kind}") \
                .selectExpr("topic", "partition", "offset", "key", "timestamp_seconds(offset) AS ts", "value").write.mode("append").parquet(folder)

    day = lambda n: datetime(2026, 1, n)
    index = search_index.InvoiceIndex(spark, str(tmp_path / "index"), buckets=2)
    publish(0, [("a", "Red-7", day(1), day(1)), ("b", "blue", day(1), day(1))], [("i", "a", "RED Straße", day(1))], [])
    index.sync(*topics)
    assert [tuple(r) for r in index.find("ReD").collect()] == [("red", "a", 2)]
    assert index.find("STRASSE").count() == 1
    publish(10, [("a", "green", day(1), day(2))], [], [("invoice", "b", day(3)), ("invoice_item", "i", day(3))])
    index.sync(*topics)
    assert [tuple(r) for r in index.entries().collect()] == [("green", "a", 1)]


def test_words_are_not_shuffled(spark, tmp_path, monkeypatch):
    """Equal texts and then the texts of a bucket are brought together; counting and writing their words moves nothing."""
    index, written = search_index.InvoiceIndex(spark, str(tmp_path), buckets=2), []
    monkeypatch.setattr(index.stored, "replace", lambda rows, parts, **how: written.append((rows, how)))
    index.sync(*[f"{tables_dir('sf0.001')}/{t}.parq[u]et" for t in ("invoice_events", "item_events", "deletion_events")])
    (rows, how), = written
    assert how == {"gathered": True}
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2 and "Exchange" not in plan[:plan.index("Generate")]
