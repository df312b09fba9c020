"""Continuous record counts per topic and minute of record time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.schemas import INVOICE_EVENT, ITEM_EVENT
from tallyline.session import new_run_dir
from tallyline.sources.tables import stream_path
from tallyline.sources.topics import RECORD_ID, read_topic_stream
from tallyline.streaming.sinks import append_once, appended

def event_counts_per_minute(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Count both change topics per one-minute window of record time as a stream.

    Each batch appends the positions and keys of its new records, and a window's count is
    taken from all of them, so records count however late they arrive and no state grows
    with a busy minute.
    """
    base = work_dir or new_run_dir(spark, "counts-per-minute")
    topics = [read_topic_stream(spark, stream_path(tables_dir, name), schema, files_per_batch).select(*RECORD_ID, "key", "ts")
              for name, schema in (("invoice_events", INVOICE_EVENT), ("item_events", ITEM_EVENT))]
    records = topics[0].unionByName(topics[1])
    append_once(records, f"{base}/records", f"{base}/checkpoint")
    per_key = appended(spark, f"{base}/records", records).groupBy(
        "topic", F.window("ts", "1 minute")["start"].alias("window_start"), "key").agg(F.count("*").alias("n"))
    return per_key.groupBy("topic", "window_start").agg(F.sum("n").alias("records"), F.count("key").alias("distinct_keys"))
