"""Plan shape: filters reach the scan, the pipeline shuffles once per input, no Python or
nested-loop join in the hot path."""

import datetime as dt

from pyspark.sql import functions as F

from tallyline.plans import analytics, event_log as ev
from tallyline.sources.extract import changed_between
from tallyline.sources.tables import read_table
from tests.helpers import assert_same, duck, tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_log_plan_shuffles_once_per_input(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = ev.build_documents(*ev.read_change_topics(spark, tables_dir("sf0.001")))
        plan = _plan(docs)
        assert plan.count("Exchange hashpartitioning") == 2
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
        assert "SortMergeJoin" in plan
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_extract_range_reaches_the_scan(spark):
    inv = read_table(spark, tables_dir("sf0.001"), "invoice")
    lo = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    hi = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
    plan = _plan(changed_between(inv, "last_updated_at", lo, hi))
    assert "PushedFilters: [IsNotNull(last_updated_at), GreaterThan(last_updated_at" in plan


def test_projection_is_pruned(spark):
    df = read_table(spark, tables_dir("sf0.001"), "item_events").select("key", "ts")
    plan = _plan(df)
    assert "ReadSchema: struct<key:string,ts:timestamp>" in plan


def test_hourly_volume(spark):
    tdir = tables_dir("sf0.01")
    assert_same(analytics.hourly_volume(spark, tdir), duck(tdir), analytics.HOURLY_VOLUME_SQL)


def test_forecast_covers_next_day(spark):
    fc = analytics.event_volume_forecast(spark, tables_dir("sf0.01"))
    rows = fc.collect()
    assert len(rows) == 48
    assert all(r.lower <= r.forecast <= r.upper for r in rows)


def test_forecast_beats_the_same_hour_of_yesterday(spark):
    series = analytics.hourly_series(spark, tables_dir("sf0.01"))
    errors = analytics.forecast_errors(series, analytics.day_forecasts(series, analytics.HALF_LIVES, analytics.DAYS_BACK)).toPandas()
    best = errors.loc[errors.groupby("topic")["error"].idxmin()]
    assert len(best) == 2 and (best["error"] < 0.95 * best["error_of_yesterday"]).all(), errors


def test_anomalies_include_the_runaway_invoice(spark):
    tdir = tables_dir("sf0.01")
    flagged = {r.key for r in analytics.anomalous_invoice_activity(spark, tdir).collect()}
    top = duck(tdir).execute("SELECT key FROM invoice_events WHERE key IS NOT NULL GROUP BY key "
                             "ORDER BY count(DISTINCT value.last_updated_at) DESC LIMIT 1").fetchone()[0]
    assert top in flagged
    total = duck(tdir).execute("SELECT count(DISTINCT key) FROM invoice_events").fetchone()[0]
    assert len(flagged) < 0.1 * total
