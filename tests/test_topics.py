import pytest

from tallyline.plans import topics as tp
from tests.helpers import assert_same, duck, tables_dir

SCALES = ["sf0.01", "odd"]

CASES = [
    (tp.tumbling_window, tp.TUMBLING_WINDOW_COUNTS_SQL),
    (tp.late_record_drop, tp.LATE_ITEM_RECORDS_SQL),
    (tp.stream_lag_monitor, tp.STREAM_LAG_SQL),
    (tp.dedupe_redelivered_events, tp.FIRST_DELIVERIES_SQL),
    (tp.latest_invoice_version, tp.LATEST_INVOICE_VERSION_SQL),
    (tp.latest_item_version, tp.LATEST_ITEM_VERSION_SQL),
    (tp.compact_event_log, tp.COMPACTED_EVENT_LOG_SQL),
    (tp.explode_document_items, tp.DOCUMENT_ITEMS_SQL),
    (tp.invoice_change_events, tp.CODE_CHANGES_SQL),
    (tp.invoice_update_sessions, tp.UPDATE_SESSIONS_SQL),
    (tp.value_to_key, tp.VALUE_TO_KEY_SQL),
    (tp.extract_key_field, tp.EXTRACT_KEY_FIELD_SQL),
    (tp.set_record_name, tp.RECORD_NAMES_SQL),
    (tp.map_values, tp.DOCUMENT_HEADERS_SQL),
    (tp.timestamp_millis, tp.EPOCH_MILLIS_SQL),
    (tp.approx_heavy_keys, tp.HEAVY_KEYS_SQL),
    (tp.hot_key_report, tp.HOT_KEYS_SQL),
    (tp.partition_offset_audit, tp.PARTITION_AUDIT_SQL),
    (tp.key_partition_consistency, tp.KEY_PARTITION_CONFLICTS_SQL),
    (tp.event_schema_validation, tp.RECORD_RULE_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, scale, job, sql):
    tdir = tables_dir(scale)
    assert_same(job(spark, tdir), duck(tdir), sql)


def test_record_name_travels_in_schema(spark):
    df = tp.with_record_name(spark.read.parquet(f"{tables_dir('sf0.001')}/invoice_events.parquet"),
                             "Invoice", "ns")
    assert df.schema["value"].metadata == {"record_name": "Invoice", "record_namespace": "ns"}


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_keys_per_hour_within_error(spark, scale):
    tdir = tables_dir(scale)
    got = {r["hour"]: r["est_keys"] for r in tp.approx_distinct_invoices_per_hour(spark, tdir).collect()}
    con = duck(tdir)
    want = con.execute("SELECT date_trunc('hour', ts), count(DISTINCT key) FROM item_events "
                       "WHERE key IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(want)
    for hour, n in want:
        est = got[hour.replace(tzinfo=None)]
        if n >= 100:
            assert abs(est - n) <= 0.05 * n
