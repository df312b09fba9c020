import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from tallyline.functions.text import normal_name
from tallyline.plans import tables as tb
from tallyline.sources.extract import MarkStore, equal_cuts, poll, range_conditions, range_folder, table_scan
from tests.helpers import assert_same, duck, tables_dir

AT = lambda second: dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)
SCALES = ["sf0.01", "odd"]

CASES = [
    (tb.jdbc_table_scan, tb.TABLE_SCAN_SQL),
    (tb.extract_restart_from_mark, tb.RESUME_MARKS_SQL),
    (tb.incremental_table_extract, tb.INVOICE_EXTRACT_SQL),
    (tb.incremental_query_extract, tb.ITEM_QUERY_EXTRACT_SQL),
    (tb.topic_route, tb.TOPIC_ROUTES_SQL),
    (tb.tables_to_topics, tb.PUBLISHED_CHANGES_SQL),
    (tb.parent_inner_join_rows, tb.ITEMS_WITH_INVOICE_SQL),
    (tb.project_child_columns, tb.ITEM_QUERY_SQL),
    (tb.invoice_validation, tb.INVOICE_RULE_VIOLATIONS_SQL),
    (tb.item_fk_check, tb.ORPHAN_ITEMS_SQL),
    (tb.items_missing_from_log, tb.UNPUBLISHED_ITEMS_SQL),
    (tb.invoices_missing_from_log, tb.UNPUBLISHED_INVOICE_VERSIONS_SQL),
    (tb.document_completeness, tb.DOCUMENT_COMPLETENESS_SQL),
    (tb.invoice_table_upsert, tb.INVOICE_UPSERT_SQL),
    (tb.invoice_item_upsert, tb.ITEM_UPSERT_SQL),
    (tb.linked_invoice_groups, tb.LINKED_INVOICE_GROUPS_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, scale, job, sql):
    tdir = tables_dir(scale)
    assert_same(job(spark, tdir), duck(tdir), sql)


@pytest.mark.parametrize("scale", SCALES)
def test_name_normalization_equals_plain_python(spark, scale):
    tdir = tables_dir(scale)
    got = {r["name_norm"]: (r["items"], r["variants"]) for r in tb.item_name_normalization(spark, tdir).collect()}
    names = [r[0] for r in duck(tdir).execute("SELECT name FROM invoice_item").fetchall()]
    want = {}
    for n in names:
        k = normal_name(n)
        items, variants = want.get(k, (0, set()))
        want[k] = (items + 1, variants | {n})
    assert got == {k: (i, len(v)) for k, (i, v) in want.items()}


def test_normal_name_laws():
    assert normal_name("  Steel   BRACKET ") == normal_name("steel bracket")
    assert normal_name("ﬁlter") == "filter"
    assert normal_name("STRASSE") == normal_name("straße")
    assert normal_name(unicodedata.normalize("NFD", "Café")) == "café"


def test_upsert_is_idempotent(spark, tmp_path):
    tdir = tables_dir("sf0.001")
    folder = str(tmp_path / "copy")
    once = tb.invoice_table_upsert(spark, tdir, table_dir=folder).collect()
    twice = tb.invoice_table_upsert(spark, tdir, table_dir=folder).collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, twice))


def test_marks_advance_and_ranges_do_not_overlap(spark, tmp_path):
    tdir = tables_dir("sf0.01")
    state = str(tmp_path / "extract")
    cut = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    first = tb.incremental_table_extract(spark, tdir, hi=cut, state_dir=state)
    second = tb.incremental_table_extract(spark, tdir, hi=tb.SETTLED_HI, state_dir=state)
    a = {r.id for r in first.collect()}
    b = {r.id for r in second.collect()}
    assert not (a & b)
    whole = tb.incremental_table_extract(spark, tdir, hi=tb.SETTLED_HI, state_dir=str(tmp_path / "one"))
    assert a | b == {r.id for r in whole.collect()}


def test_stopped_poll_is_finished_first(spark, tmp_path):
    """A run stops after writing a range; the next one has a later bound and finds each row once."""
    from tallyline.sources import extract
    at = lambda s, us=0: dt.datetime(2026, 1, 1, 0, 0, s, us, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(i, at(i // 4, 250_000 * (i % 4))) for i in range(40)], "id int, changed timestamp")
    store = extract.MarkStore(spark, f"{tmp_path}/state")
    out = f"{tmp_path}/topic"
    assert extract.poll(store, "s", rows, "changed", at(1), out).count() == 5
    assert extract.poll(store, "s", rows, "changed", at(1, 250_000), out).count() == 1
    assert extract.poll(store, "s", rows, "changed", at(1, 500_000), out).count() == 1
    store.record_range("s", store.resume("s"), at(4))
    extract.changed_between(rows, "changed", store.resume("s"), at(4)).write.parquet(
        extract.range_folder(out, store.resume("s"), at(4)))
    extract.poll(store, "s", rows, "changed", at(9, 999_999), out)
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == list(range(40))


def files_in(folder):
    return {str(p.relative_to(folder)): p.read_bytes() for p in folder.rglob("*") if p.is_file() and not p.name.startswith(".")}


def test_idle_polls_leave_no_files(spark, tmp_path):
    rows = spark.createDataFrame([(1, AT(0))], "id int, changed timestamp")
    store = MarkStore(spark, f"{tmp_path}/state")
    assert poll(store, "s", rows, "changed", AT(1), f"{tmp_path}/topic").count() == 1
    poll(store, "s", rows, "changed", AT(2), f"{tmp_path}/topic")
    before = set(files_in(tmp_path))
    for second in range(3, 40):
        assert poll(store, "s", rows, "changed", AT(second), f"{tmp_path}/topic").count() == 0
    assert set(files_in(tmp_path)) == before
    assert MarkStore(spark, f"{tmp_path}/state").resume("s") == AT(39)


def test_poll_reads_its_source_once(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    def counted(time):
        reads.add(1)
        return time

    rows = spark.createDataFrame([(n, AT(n)) for n in range(20)] + [(None, None), (19, AT(19))], "id int, changed timestamp") \
        .withColumn("changed", F.udf(counted, "timestamp").asNondeterministic()("changed"))
    store = MarkStore(spark, f"{tmp_path}/state")
    assert poll(store, "s", rows, "changed", AT(9), f"{tmp_path}/topic").count() == 10
    before = reads.value
    assert poll(store, "s", rows, "changed", AT(30), f"{tmp_path}/topic").count() == 11
    assert reads.value - before == 22


def test_open_range_whose_rows_changed_again(spark, tmp_path):
    """A run stops after writing a row, which then changes once more: only its new state is returned."""
    rows = lambda second: spark.createDataFrame([(1, AT(second))], "id int, changed timestamp")
    store, topic = MarkStore(spark, f"{tmp_path}/state"), f"{tmp_path}/topic"
    poll(store, "s", rows(1), "changed", AT(1), topic)
    store.record_range("s", AT(1), AT(3))
    rows(2).write.parquet(range_folder(topic, AT(1), AT(3)))
    assert [r.changed for r in poll(store, "s", rows(5), "changed", AT(6), topic).collect()] == [AT(5).replace(tzinfo=None)]
    assert spark.read.parquet(topic).count() == 3


def test_stopped_publication_keeps_its_positions(spark, tmp_path, monkeypatch):
    """A run stops between writing its records and storing its mark; more rows have changed when it is repeated."""
    invoices = [(f"i{n}", "c", AT(0), AT(n // 3)) for n in range(60)]
    items = spark.createDataFrame([(f"t{n}", f"i{n % 60}", "n") for n in range(200)], "id string, invoice_id string, name string")
    table = lambda rows: spark.createDataFrame(rows, "id string, code string, created_at timestamp, last_updated_at timestamp")
    tb.publish_changes(table(invoices[:30]), items, str(tmp_path))
    store_mark = MarkStore.store_mark
    monkeypatch.setattr(MarkStore, "store_mark", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        tb.publish_changes(table(invoices[:50]), items, str(tmp_path))
    monkeypatch.setattr(MarkStore, "store_mark", store_mark)
    topic = f"{tmp_path}/topics/source-mysql-invoice"
    place = lambda: {(r.partition, r.offset): r.key for r in spark.read.parquet(topic).collect()}
    stopped = place()
    assert len(stopped) == 50
    tb.publish_changes(table(invoices), items.repartition(7), str(tmp_path))
    assert len(place()) == 60 and stopped.items() <= place().items()
    for partition in range(6):
        offsets = sorted(o for p, o in place() if p == partition)
        assert offsets == list(range(len(offsets)))


@pytest.mark.parametrize("parts", [1, 4, 50])
def test_table_scan_in_any_number_of_ranges(spark, parts):
    tdir = tables_dir("sf0.01")
    assert_same(tb.jdbc_table_scan(spark, tdir, parts), duck(tdir), tb.TABLE_SCAN_SQL)
    rows = spark.createDataFrame([(i if i % 9 else None,) for i in range(5000)], "n int")
    cuts = equal_cuts(rows, "n", parts)
    sizes = [rows.where(c).count() for c in range_conditions("n", cuts)]
    assert len(sizes) == parts and sum(sizes) == 5000 == table_scan(rows, "n", cuts).count()
    assert max(sizes[1:], default=0) <= 5000 / parts + 5
    assert equal_cuts(rows.where("n IS NULL"), "n", parts) == []


def test_merge_rewrites_only_changed_buckets(spark, tmp_path):
    source = spark.createDataFrame([(f"i{n}", "old", AT(0), AT(0)) for n in range(300)],
                                   "id string, code string, created_at timestamp, last_updated_at timestamp")
    copy = tb.TableCopy(spark, str(tmp_path), source, buckets=8)
    newer = tb.F.col("t.last_updated_at") >= tb.F.col("c.last_updated_at")
    before = {name: data for name, data in files_in(tmp_path).items() if "bucket=" in name}
    change = spark.createDataFrame([("i7", "new", AT(0), AT(1)), ("i8", "stale", AT(0), AT(0))], source.schema)
    for _ in range(3):
        rows = {r.id: r.code for r in copy.merge(change, newer, tb.merge_invoices).collect()}
        assert len(rows) == 300 and {i for i, code in rows.items() if code != "old"} == {"i7"}
        after = {name: data for name, data in files_in(tmp_path).items() if "bucket=" in name}
        assert before.items() <= after.items() and len({name.split("/")[2] for name in after.keys() - before.keys()}) == 1


def test_second_publication_keeps_the_first(spark, tmp_path):
    tdir, base = tables_dir("sf0.001"), str(tmp_path)
    first = tb.tables_to_topics(spark, tdir, base).count()
    assert first and tb.tables_to_topics(spark, tdir, base).count() == 0
    both = [spark.read.parquet(f"{base}/topics/{t}") for t in ("source-mysql-invoice", "source-mysql-invoice-item")]
    assert sum(t.count() for t in both) == first
    assert all(t.select("partition", "offset").distinct().count() == t.where("ts IS NOT NULL").count() for t in both)


def test_long_chain_is_one_component(spark):
    from tallyline.operators.graph import connected_components
    edges = [(i, i - 1) for i in range(400, 0, -1)] + [(900, 901), (901, 900), (5, 5), (None, 7)]
    got = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {tuple(r) for r in got} == {(i, 0) for i in range(401)} | {(900, 900), (901, 900)}
    assert len(got) == 403


def test_range_conditions_meet_each_value_once(spark):
    values = [None, "", "0", "3fff", "4000", "7", "8000", "a'b", "c000", "zz"]
    ids = spark.createDataFrame([(v,) for v in values], "id string")
    for splits in ([], ["5"], ["a'b", "4000", "4000"], ["4000", "8000", "c000"]):
        met = [r.id for c in range_conditions("id", splits) for r in ids.where(c).collect()]
        assert sorted(met, key=str) == sorted(values, key=str)
