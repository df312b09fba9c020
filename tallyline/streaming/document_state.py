"""The invoice event log kept current from both change topics, however late records arrive.

Every micro-batch adds its records to the job's own state.  It then rebuilds, with
the batch definition of the documents and from all records stored so far, only those windows
that the new records can change.  No watermark is involved, so lateness drops nothing.  A
retried batch overwrites what it wrote before.

A late item can move an invoice from the window where it stood alone to a later one.  The
emptied window gets a log record without a value, which removes the old document.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.functions.columns import second_window_start
from tallyline.operators.joins import JOIN_BOUND_MS
from tallyline.plans.event_log import build_documents
from tallyline.schemas import (DOCUMENT_VALUE, INVOICE_EVENT, INVOICE_FIELDS, INVOICE_VALUE, ITEM_EVENT, ITEM_FIELDS,
                               ITEM_VALUE, OUTPUT_TOPIC)
from tallyline.session import list_folder, new_run_dir
from tallyline.sources.stored import PartTable
from tallyline.sources.tables import stream_path
from tallyline.sources.topics import read_topic_stream, valid_records

FILES_PER_BATCH = 1000
RECENT_BATCHES = 20  # batches that are merged into their days together
ENVELOPE = ["topic", "partition", "offset", "key", "ts"]

STATE_SCHEMA = T.StructType([
    *[INVOICE_EVENT[c] for c in ENVELOPE],
    T.StructField("invoice", INVOICE_VALUE),
    T.StructField("item", ITEM_VALUE),
    T.StructField("second", T.LongType()),
    T.StructField("batch", T.LongType()),
])

LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("value", DOCUMENT_VALUE),
    T.StructField("started", T.LongType()),
    T.StructField("run", T.StringType()),
    T.StructField("batch", T.LongType()),
])


def day_of(second):
    return F.floor(second / 86400).cast("long")


def both_topics(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Valid records of both topics in one stream, with the second and day of their time."""
    inv = valid_records(invoices, INVOICE_FIELDS).select(*ENVELOPE, F.col("value").alias("invoice"),
                                                         F.lit(None).cast(ITEM_VALUE).alias("item"))
    itm = valid_records(items, ITEM_FIELDS).select(*ENVELOPE, F.lit(None).cast(INVOICE_VALUE).alias("invoice"),
                                                   F.col("value").alias("item"))
    second = F.floor(F.unix_millis("ts") / 1000).cast("long")
    return inv.unionByName(itm).withColumn("second", second).withColumn("day", day_of(F.col("second")))


def all_documents(stored: DataFrame, bound_ms: int = JOIN_BOUND_MS) -> DataFrame:
    """``key, window_start, value`` of every document that stored records make."""
    invoices = stored.where("invoice IS NOT NULL").select(*ENVELOPE, F.col("invoice").alias("value"))
    items = stored.where("item IS NOT NULL").select(*ENVELOPE, F.col("item").alias("value"))
    return build_documents(invoices, items, bound_ms=bound_ms).select("key", "window_start", F.struct(*DOCUMENT_VALUE.names).alias("value"))


def seconds_reached(bound_ms: int = JOIN_BOUND_MS) -> int:
    """How many seconds away a record can change windows."""
    return -(-bound_ms // 1000)


def changed_documents(new: DataFrame, stored: DataFrame, bound_ms: int = JOIN_BOUND_MS) -> DataFrame:
    """Documents of the windows that ``new`` records can change, built from the ``stored`` ones.

    A record can change windows up to the join bound away, and those need the records up to
    the bound around them.  ``value`` is null for a window that its invoice has left.
    """
    reach, changed = seconds_reached(bound_ms), new.select("key", "second").distinct()

    def seconds_around(span: int) -> DataFrame:
        away = F.explode(F.array(*[F.lit(n) for n in range(-span, span + 1)]))
        around = changed.select("key", "second", away.alias("away")).select("key", (F.col("second") + F.col("away")).alias("second"))
        return around.hint("merge")  # its size is guessed from the compressed files, and a large batch is no broadcast

    window = ["key", "window_start"]
    touched = seconds_around(reach).select("key", F.timestamp_seconds("second").alias("window_start"))
    docs = all_documents(stored.join(seconds_around(2 * reach), ["key", "second"], "left_semi"), bound_ms)
    # Every stored invoice has an id; unlike the whole value, it lets the scan skip files of items.
    own_windows = stored.where("invoice.id IS NOT NULL").select("key", second_window_start("ts", 1000).alias("window_start"))
    # Both sides meet the touched windows first, so that the full join finds them already in place.
    return docs.join(touched, window, "left_semi").join(own_windows.join(touched, window, "left_semi").distinct(), window, "full")


class StoredRecords:
    """All records a job has received, in one part for each day of record time.

    A batch first lies in one of ``recent`` places; when all are full, their records are merged
    into their days.  The number of files follows the days, not the batches.
    """

    def __init__(self, spark: SparkSession, folder: str, recent: int):
        self.spark, self.folder, self.places = spark, folder, recent
        self.days = PartTable(spark, f"{folder}/days", STATE_SCHEMA, "day")

    def _recent(self, through: int) -> DataFrame:
        merged = self.days.note()
        files = self.spark.read.schema(T.StructType([*STATE_SCHEMA, T.StructField("day", T.LongType())])).parquet(f"{self.folder}/recent").drop("place")
        return files.where((F.col("batch") > (-1 if merged is None else merged)) & (F.col("batch") <= through))

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch.  Repeating the latest one replaces it."""
        merged = self.days.note()
        if batch_id - 1 - (-1 if merged is None else merged) >= self.places:
            recent = self._recent(batch_id - 1)
            touched = [row.day for row in recent.select("day").distinct().collect()]
            self.days.replace(self.days.read(touched).unionByName(recent), touched, note=batch_id - 1)
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .option("compression", "zstd").parquet(f"{self.folder}/recent/place={batch_id % self.places}")

    def read(self, through: int, days: list[int] | None = None) -> DataFrame:
        """Records of all batches up to ``through``, of the given days or of all."""
        recent = self._recent(through)
        if days is not None:
            recent = recent.where(F.col("day").isin(days))
        return recent if self.days.note() is None else self.days.read(days).unionByName(recent)


class DocumentStateJob:
    """One deployment: its topics, its state folder and its output log."""

    def __init__(self, spark: SparkSession, invoice_topic: str, item_topic: str, work_dir: str | None = None,
                 files_per_batch: int = FILES_PER_BATCH, recent_batches: int = RECENT_BATCHES):
        self.spark = spark
        self.invoice_topic, self.item_topic = invoice_topic, item_topic
        self.work_dir = (work_dir or new_run_dir(spark, "document-state")).rstrip("/")
        self.files_per_batch, self.recent_batches = files_per_batch, recent_batches

    @property
    def output_log(self) -> str:
        return f"{self.work_dir}/{OUTPUT_TOPIC}"

    def run(self, replay: bool = False, once: bool = True) -> str:
        """Take in what the topics hold beyond the saved progress; return the run's identity.

        ``replay=True`` ignores saved progress: under a fresh identity it reads both topics
        from their first record to their present end, and only then appends every document to the same
        log again, each one once.  A replay that stops before leaves the log as it was.
        ``once=False`` keeps the query running.
        """
        identity = f"replay-{uuid.uuid4().hex}" if replay else "main"
        base, log, started = f"{self.work_dir}/runs/{identity}", self.output_log, time.time_ns()
        stored = StoredRecords(self.spark, f"{base}/records", self.recent_batches)

        def publish(documents: DataFrame, batch_id: int) -> None:
            documents.select(F.lit(OUTPUT_TOPIC).alias("topic"), "key", "window_start", "value", F.lit(started).alias("started")) \
                .write.mode("overwrite").option("compression", "zstd").parquet(f"{log}/run={identity}/batch={batch_id}")

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            found, span = Observation(), 2 * seconds_reached()
            stored.add(batch.observe(found, F.collect_set(day_of(F.col("second") - span)).alias("first"),
                                     F.collect_set(day_of(F.col("second") + span)).alias("last")), batch_id)
            if batch_id:
                records = stored.read(batch_id, sorted({*found.get["first"], *found.get["last"]}))
                publish(changed_documents(records.where(F.col("batch") == batch_id), records), batch_id)
            else:  # A first batch makes every document, and there is none yet that it could change.
                publish(all_documents(stored.read(batch_id)), batch_id)

        def start(take: Callable[[DataFrame, int], None], to_end: bool) -> None:
            records = both_topics(read_topic_stream(self.spark, self.invoice_topic, INVOICE_EVENT, self.files_per_batch),
                                  read_topic_stream(self.spark, self.item_topic, ITEM_EVENT, self.files_per_batch))
            query = records.writeStream.foreachBatch(take).option("checkpointLocation", f"{base}/checkpoint")
            query = (query.trigger(availableNow=True) if to_end else query).start()
            if to_end:
                query.awaitTermination()

        if replay:
            read = []

            def store_batch(batch: DataFrame, batch_id: int) -> None:
                stored.add(batch, batch_id)
                read.append(batch_id)

            start(store_batch, True)
            if read:
                publish(all_documents(stored.read(read[-1])), read[-1])
        if not (replay and once):
            start(write_batch, once)
        return identity

    def log_records(self) -> DataFrame:
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.output_log)

    def documents(self, identity: str | None = None) -> DataFrame:
        """The current document of each key and window: of one run, or of the run started last."""
        latest = self.log_records()
        if identity is not None:
            latest = latest.where(F.col("run") == identity)
        # One batch of one run has each window once, so there is no newer document to look for.
        if identity is None or len(list_folder(self.spark, f"{self.output_log}/run={identity}") or []) != 1:
            latest = latest.groupBy("key", "window_start").agg(F.max_by("value", F.struct("started", "batch")).alias("value"))
        return latest.where("value IS NOT NULL").select("key", "window_start", "value.*")


def materialized_window_state(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The current document per key and window, items included, from durable state that a
    restart with the same ``work_dir`` continues."""
    job = DocumentStateJob(spark, stream_path(tables_dir, "invoice_events"), stream_path(tables_dir, "item_events"), work_dir)
    return job.documents(job.run())
