"""Polling both source tables again and again into their topics."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans.tables import topic_for
from tallyline.schemas import INVOICE_SOURCE, ITEM_SOURCE
from tallyline.session import list_folder
from tallyline.sources.extract import MarkStore, poll

POLLED = "poll_time timestamp, topic string, key string, id string, name string, code string, last_updated_at timestamp"


def keep_polling(spark: SparkSession, source_at: Callable[[dt.datetime], tuple[DataFrame, DataFrame]],
                 times: Iterable[dt.datetime], home: str) -> None:
    """Poll both sources at each of the ascending ``times``, each poll going on from the last marks.

    ``source_at`` gives the invoices (``id, code, last_updated_at``) and the rows of the item
    query (``id, invoice_id, name, last_updated_at``) as they are at a time.  A poll appends
    what changed since the one before to the topic folders under ``home`` and then moves the
    source's mark; if nothing changed it leaves no file.  After a stop, the same call repeats
    the poll that was open, into the same folder, and skips those that had ended.
    """
    store, null = MarkStore(spark, f"{home}/state"), F.lit(None).cast("string")
    ended = {connector: store.resume(connector) for connector in (INVOICE_SOURCE, ITEM_SOURCE)}
    for at in times:
        invoices, items = source_at(at)
        for connector, rows, key, name, code in (
                (INVOICE_SOURCE, invoices, "id", null, F.col("code")), (ITEM_SOURCE, items, "invoice_id", F.col("name"), null)):
            if ended[connector] is not None and at <= ended[connector]:
                continue
            topic = topic_for(connector)
            records = rows.select(F.lit(at).alias("poll_time"), F.lit(topic).alias("topic"), F.col(key).alias("key"), "id",
                                  name.alias("name"), code.alias("code"), "last_updated_at")
            poll(store, connector, records, "last_updated_at", at, f"{home}/topics/{topic}")


def polled_records(spark: SparkSession, home: str) -> DataFrame:
    """All records that ``keep_polling`` has appended to the topics under ``home``."""
    topics = [f"{home}/topics/{topic_for(connector)}" for connector in (INVOICE_SOURCE, ITEM_SOURCE)]
    out = spark.createDataFrame([], POLLED)
    for path in topics:
        if list_folder(spark, path):
            out = out.unionByName(spark.read.parquet(path).select(*out.columns))
    return out
