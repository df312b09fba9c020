import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyline.plans import event_log as ev
from tallyline.schemas import INVOICE_EVENT, ITEM_EVENT
from tests.helpers import assert_same, duck, spark_rows, tables_dir

SCALES = ["sf0.001", "sf0.01", "odd"]

CASES = [
    (ev.interval_left_join_rows, ev.INTERVAL_LEFT_JOIN_SQL),
    (ev.attach_child_rows, ev.ATTACH_CHILD_SQL),
    (ev.unmatched_parent_emit, ev.UNMATCHED_PARENTS_SQL),
    (ev.group_by_key, ev.JOIN_ROWS_PER_KEY_SQL),
    (ev.invoice_event_log, ev.INVOICE_EVENT_LOG_SQL),
    (ev.invoice_event_log_items, ev.EVENT_LOG_ITEMS_SQL),
    (ev.invoice_event_log_parent_window, ev.PARENT_WINDOW_EVENT_LOG_SQL),
    (ev.select_key_records, ev.SELECT_KEY_SQL),
    (ev.split_documents, ev.SPLIT_DOCUMENTS_SQL),
    (ev.changelog_stream, ev.CHANGELOG_VERSIONS_SQL),
    (ev.reindex_event_log, ev.INVOICE_EVENT_LOG_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, scale, job, sql):
    tdir = tables_dir(scale)
    assert_same(job(spark, tdir), duck(tdir), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(ev.join_match_quality, ev.MATCH_QUALITY_SQL),
                                     (ev.tap_stage_counts, ev.STAGE_COUNTS_SQL)],
                         ids=["join_match_quality", "tap_stage_counts"])
def test_monitoring_matches_sql_statement(spark, scale, job, sql):
    tdir = tables_dir(scale)
    assert_same(job(spark, tdir), duck(tdir), sql)


def _rank_ok(values, q, v):
    import math
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantile_sketches_within_rank_error(spark, scale):
    tdir = tables_dir(scale)
    con = duck(tdir)
    gaps = [r[0] for r in con.execute(ev.JOIN_ROWS_CTE + " SELECT epoch_ms(c_ts) - epoch_ms(p_ts) FROM j "
                                      "WHERE c_ts IS NOT NULL").fetchall()]
    for r in ev.approx_join_gap_quantiles(spark, tdir).collect():
        assert _rank_ok(gaps, r["q"], r["gap_ms"])
    sizes = [r[0] for r in con.execute(ev.DOCUMENTS_CTE + " SELECT len(items) FROM d").fetchall()]
    got = ev.approx_items_per_document_quantiles(spark, tdir).collect()
    assert sorted(r["q"] for r in got) == [0.5, 0.9, 0.99]
    for r in got:
        assert _rank_ok(sizes, r["q"], r["value"])


def test_late_drop_keeps_unmatched_and_only_drops(spark):
    tdir = tables_dir("sf0.01")
    full = {(r.key, r.window_start): len(r["items"]) for r in ev.build_documents(*ev.read_change_topics(spark, tdir)).collect()}
    late = {(r.key, r.window_start): len(r["items"]) for r in ev.invoice_event_log_late_drop(spark, tdir).collect()}
    assert set(late) <= set(full)
    assert all(late[k] <= full[k] for k in late)
    assert sum(late.values()) < sum(full.values())


def test_hand_worked_joins_and_windows(spark):
    """Times in ms after a whole second; ``late`` is delivered after a record a minute ahead."""
    start = dt.datetime(2023, 10, 1, 20, 10, 22, tzinfo=dt.timezone.utc)
    at = lambda ms: start + dt.timedelta(milliseconds=ms)
    parents = [("A", 100), ("B", 100), ("C", 500), ("D", 900), ("E", 900), ("E", 1100), (None, 100), ("L", 100)]
    children = [("C", "c1", -501), ("C", "c2", -500), ("O", "o", 100), (None, "n", 100), ("A", "a1", 200), ("A", "a2", 300),
                ("D", "d1", 950), ("D", "d2", 1050), ("E", "x", 1200), ("C", "c3", 1500), ("C", "c4", 1501),
                ("O", "ahead", 60_000), ("L", "late", 100)]
    inv = spark.createDataFrame([("p", 0, i, k, at(t), (k or "-", "code", start, start)) for i, (k, t) in enumerate(parents)], INVOICE_EVENT)
    items = spark.createDataFrame([("c", 0, i, k, at(t), (n, k or "-", n, start)) for i, (k, n, t) in enumerate(children)], ITEM_EVENT)
    want = {("A", 0): ["a1", "a2"], ("B", 0): [], ("C", 0): ["c2"], ("C", 1): ["c3"], ("D", 0): ["d1"], ("D", 1): ["d2"],
            ("E", 1): ["x", "x"], ("L", 0): ["late"]}

    def found(docs):
        docs = docs.withColumn("second", F.unix_timestamp("window_start") - int(start.timestamp()))
        return {(r.key, r.second): [i.name for i in r["items"]] for r in docs.collect()}

    assert found(ev.build_documents(inv, items)) == want
    del want["L", 0]
    assert found(ev.late_drop_documents(inv, items)) == want


def test_readers_move_to_a_rebuilt_log(spark, tmp_path):
    tdir, home = tables_dir("sf0.001"), str(tmp_path)
    first = spark_rows(ev.reindex_event_log(spark, tdir, home))
    ev.write_event_log(ev.build_documents(*ev.read_change_topics(spark, tdir)).limit(1), f"{home}/unfinished")
    assert spark_rows(ev.read_current_log(spark, home)) == first
    ev.switch_readers(spark, home, f"{home}/unfinished")
    assert ev.read_current_log(spark, home).count() == 1
