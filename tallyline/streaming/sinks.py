"""Typed keyed topic sources and exactly-once topic sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.ordering import merge_ranges, offset_ranges, outside_ranges
from tallyline.schemas import INVOICE_EVENT, INVOICE_FIELDS, ITEM_EVENT, ITEM_FIELDS
from tallyline.session import new_run_dir
from tallyline.sources.tables import stream_path
from tallyline.sources.topics import RECORD_ID, read_topic_stream, value_complete


def typed_records(stream: DataFrame, fields: list[str]) -> DataFrame:
    """Topic records with the value flattened and a ``valid`` flag (key and every value field set)."""
    ok = F.col("key").isNotNull() & value_complete(fields)
    return stream.select(*RECORD_ID, "key", "ts", *[F.col(f"value.{f}").alias(f) for f in fields], ok.alias("valid"))


def append_once(stream: DataFrame, folder: str, checkpoint: str, split_by: tuple[str, ...] = (), once: bool = True,
                as_written: Callable[[DataFrame], DataFrame] = lambda records: records):
    """Append each record of a topic to ``folder`` once, however late or often it arrives.

    Every micro-batch writes its own subfolder, which a retried batch overwrites.  Copies are
    found by position: beside the checkpoint lie the ranges of offsets seen so far in each topic
    partition, one range for a log without gaps.  No record written before is read again.
    ``as_written`` filters and shapes the records for storage.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ranges = f"{checkpoint.rstrip('/')}-offsets/slot="
        fresh, spark = batch.dropDuplicates(RECORD_ID), batch.sparkSession
        seen = offset_ranges(fresh)
        if batch_id:  # what the batch before stored; the other slot may hold a stopped run of this batch
            earlier = spark.read.schema(seen.schema).parquet(f"{ranges}{(batch_id - 1) % 2}")
            fresh, seen = outside_ranges(fresh, earlier), merge_ranges(seen.unionByName(earlier))
        writer = as_written(fresh).write.mode("overwrite")
        (writer.partitionBy(*split_by) if split_by else writer).parquet(f"{folder}/batch={batch_id}")
        seen.coalesce(1).write.mode("overwrite").parquet(f"{ranges}{batch_id % 2}")

    query = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    query = (query.trigger(availableNow=True) if once else query).start()
    if once:
        query.awaitTermination()
    return query


def appended(spark: SparkSession, folder: str, like: DataFrame) -> DataFrame:
    """The records in a folder written by ``append_once`` in the form of ``like``."""
    return spark.read.schema(like.schema).parquet(folder)


def keyed_stream_source(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Subscribe to the item topic with its declared schema; records that break the schema go
    to their own quarantine subfolders (``valid=false``).  Returns every record with its flag."""
    base = work_dir or new_run_dir(spark, "item-source")
    stream = typed_records(read_topic_stream(spark, stream_path(tables_dir, "item_events"), ITEM_EVENT, files_per_batch), ITEM_FIELDS)
    append_once(stream, f"{base}/records", f"{base}/checkpoint", split_by=("valid",))
    return appended(spark, f"{base}/records", stream).select("partition", "offset", "key", "ts", *ITEM_FIELDS, "valid")


def keyed_stream_sink(spark: SparkSession, topic_glob: str, topic_dir: str, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """One run of the invoice sink: append the valid records that the source topic holds now to
    ``topic_dir``.  Called again with the same checkpoint it continues where it stopped."""
    typed = typed_records(read_topic_stream(spark, topic_glob, INVOICE_EVENT, files_per_batch), INVOICE_FIELDS)

    def as_records(rows: DataFrame) -> DataFrame:
        return rows.where("valid").select(*RECORD_ID, "key", "ts", F.struct(*INVOICE_FIELDS).alias("value"))

    append_once(typed, topic_dir, checkpoint, as_written=as_records)
    return appended(spark, topic_dir, as_records(typed)).select("key", "ts", "value.*")
