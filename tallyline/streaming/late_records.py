"""Marks late item records as they stream in, with one clock for each log partition.

A window without grace rejects a record if the clock has passed the window's end.  The clock is the
greatest record time among the records before it in its partition, and moves with each record; the borders of
micro-batches play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tallyline.schemas import ITEM_EVENT
from tallyline.session import new_run_dir
from tallyline.sources.tables import stream_path
from tallyline.sources.topics import read_topic_stream

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MARKED = "topic string, partition int, offset long, micros long, late boolean"


class PartitionClock(StatefulProcessor):
    """Keeps a partition's newest time and the last offset it has read."""

    def __init__(self, size_ms: int):
        self.size = size_ms * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.clock = handle.getValueState("clock", "newest long, last long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        newest, last = self.clock.get() if self.clock.exists() else (np.iinfo(np.int64).min, -1)
        records = pd.concat(list(rows)).drop_duplicates("offset").sort_values("offset")
        records = records[records["offset"] > last]  # the others are copies
        if len(records):
            times = records["micros"].to_numpy()
            clock = np.maximum.accumulate(np.concatenate(([newest], times)))
            records["late"] = times - times % self.size + self.size <= clock[:-1]
            self.clock.update((int(clock[-1]), int(records["offset"].iloc[-1])))
            yield records[["topic", "partition", "offset", "micros", "late"]]

    def close(self) -> None:
        pass


def mark_late_records(spark: SparkSession, topic: str, work_dir: str, size_ms: int = 1000,
                      files_per_batch: int | None = None) -> DataFrame:
    """Mark the item records that ``topic`` (a folder or glob) holds beyond the progress saved in ``work_dir``.

    The topic must deliver each partition in the order of its offsets, as a log does; a record
    behind the last offset read is a copy and counts once.  Returns ``partition, offset, ts, late``
    of all runs so far.
    """
    records = read_topic_stream(spark, topic, ITEM_EVENT, files_per_batch) \
        .select("topic", "partition", "offset", F.unix_micros("ts").alias("micros"))
    marked = records.groupBy("topic", "partition").transformWithStateInPandas(
        PartitionClock(size_ms), outputStructType=MARKED, outputMode="Append", timeMode="None")
    marks, before = f"{work_dir}/marked", spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        marked.writeStream.foreachBatch(lambda batch, n: batch.write.mode("overwrite").parquet(f"{marks}/batch={n}")) \
            .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, before)
    return spark.read.schema(MARKED).parquet(marks).select("partition", "offset", F.timestamp_micros("micros").alias("ts"), "late")


def late_record_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Mark late item records continuously, by the same rule as the batch job over the whole log."""
    return mark_late_records(spark, stream_path(tables_dir, "item_events"), work_dir or new_run_dir(spark, "late-records"))
