from collections import Counter
from itertools import combinations

import pytest

from tallyline.functions.text import normal_name
from tallyline.plans import analytics, clients, event_log, history, tables
from tests.helpers import assert_same, duck, tables_dir

CASES = [
    (history.invoice_history, history.INVOICE_HISTORY_SQL),
    (history.invoice_document_history, history.INVOICE_DOCUMENT_HISTORY_SQL),
    (clients.invoices_with_clients, clients.INVOICES_WITH_CLIENTS_SQL),
    (history.invoice_item_changes, history.INVOICE_ITEM_CHANGES_SQL),
    (event_log.late_drop_counts, event_log.LATE_DROPS_PER_HOUR_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, scale, job, sql):
    tdir = tables_dir(scale)
    assert_same(job(spark, tdir), duck(tdir), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_published_log_reads_like_a_topic(spark, scale):
    tdir = tables_dir(scale)
    records = event_log.publish_event_log(spark, tdir).toPandas().sort_values(["partition", "offset"])
    assert len(records) == event_log.build_documents(*event_log.read_change_topics(spark, tdir)).count()
    assert not records.duplicated(["partition", "offset"]).any()
    assert records.groupby("key")["partition"].nunique().max() == 1
    assert records.groupby("partition")["ts"].apply(lambda t: t.is_monotonic_increasing).all()


def test_child_ids_change_only_the_item_ids(spark):
    tdir = tables_dir("sf0.001")
    docs = event_log.build_documents(*event_log.read_change_topics(spark, tdir))
    names = lambda df: sorted((r["key"], r["window_start"], [i["name"] for i in r["items"]]) for r in df.collect())
    own = event_log.invoice_event_log_child_ids(spark, tdir)
    assert names(own) == names(docs)
    assert own.selectExpr("explode(items) i", "id").where("i.id = id").count() == 0


def test_record_places_follow_their_times(spark):
    tdir = tables_dir("sf0.01")
    records = tables.record_time(spark, tdir).toPandas().sort_values(["topic", "partition", "offset"])
    assert len(records) == duck(tdir).execute(
        "SELECT (SELECT count(*) FROM invoice) + (SELECT count(*) FROM invoice_item SEMI JOIN invoice v "
        "ON invoice_id = v.id)").fetchone()[0]
    assert not records.duplicated(["topic", "partition", "offset"]).any()
    assert records.groupby("key")["partition"].nunique().max() == 1
    assert records.groupby(["topic", "partition"])["ts"].apply(lambda t: t.is_monotonic_increasing).all()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_item_pairs_equal_a_count_of_all_pairs(spark, scale):
    tdir = tables_dir(scale)
    names = {}
    for invoice, name in duck(tdir).execute("SELECT invoice_id, name FROM invoice_item").fetchall():
        names.setdefault(invoice, set()).add(normal_name(name))
    alone = Counter(n for s in names.values() for n in s)
    pairs = Counter(p for s in names.values() for p in combinations(sorted(s, key=str.encode), 2))
    want = {(a, b, n, round(n * len(names) / (alone[a] * alone[b]), 9)) for (a, b), n in pairs.items()
            if n * 100 >= len(names)}
    got = [(*r[:3], round(r[3], 9)) for r in analytics.item_pair_affinity(spark, tdir).collect()]
    assert len(got) == len(want) and set(got) == want
