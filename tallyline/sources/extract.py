"""Extracting source tables: full parallel scans, mark-bounded incremental polls, and the
store of extraction marks.

A poll takes the rows whose change column is past the stored mark and at most a settled
upper bound, so rows that commit later with a time equal to the mark are not skipped.  The
range ``(lo, hi]`` is recorded before the rows are written, each range is written to its own
folder (a retry rewrites it in place), and ``hi`` becomes the new mark only after the write.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyline.operators.ordering import numbered
from tallyline.session import list_folder, new_run_dir, remove_run_dir
from tallyline.sources.stored import StateFile

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def range_conditions(column: str, splits: list) -> list[str]:
    """SQL conditions that cut a column at ``splits``: each value, null too, meets exactly one."""
    cuts = ["'" + str(s).replace("'", "''") + "'" for s in sorted(set(splits))]
    if not cuts:
        return ["1 = 1"]
    inner = [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *inner, f"{column} >= {cuts[-1]}"]


def equal_cuts(rows: DataFrame, column: str, parts: int, accuracy: int = 10_000) -> list:
    """Values that cut a number or time column into ``parts`` ranges of about equally many rows.

    They come from a mergeable quantile sketch in one pass; a range misses its share by about
    1 / ``accuracy`` of all rows.  Fewer cuts come back if values repeat or all are null.
    """
    shares = [i / parts for i in range(1, parts)]
    if not shares:
        return []
    cuts = F.percentile_approx(column, shares, accuracy)
    if not isinstance(rows.schema[column].dataType, NumericType):
        cuts = cuts.cast("array<string>")  # times as text in the session's zone, in which ranges are read too
    return sorted(set(rows.agg(cuts.alias("cuts")).first()["cuts"] or []))


def table_scan(rows: DataFrame, column: str, cuts: list) -> DataFrame:
    """Read a whole table in ranges of ``column``, each with its own scan and pushed-down bounds."""
    return reduce(DataFrame.unionAll, [rows.where(condition) for condition in range_conditions(column, cuts)])


def jdbc_scan(spark: SparkSession, url: str, table: str, allowed: list[str], column: str, parts: int,
              properties: dict | None = None) -> DataFrame:
    """Read a whole allow-listed table over JDBC, one parallel read for each range of
    ``column`` (the first poll of a new source)."""
    if table not in allowed:
        raise ValueError(f"table {table} is not on the allow-list")
    cuts = equal_cuts(spark.read.jdbc(url, table, properties=properties or {}), column, parts)
    return spark.read.jdbc(url, table, predicates=range_conditions(column, cuts), properties=properties or {})


def latest_marks(marks: DataFrame) -> DataFrame:
    """Where each connector resumes: its latest stored mark (greatest ``recorded_at``, then
    ``poll_id``; exact repeats count once).  A null mark means a full load."""
    distinct = marks.distinct()
    agg = distinct.groupBy("connector").agg(
        F.max_by("mark", F.struct("recorded_at", "poll_id")).alias("resume_mark"),
        F.count(F.lit(1)).alias("marks_stored"))
    return agg.select("connector", "resume_mark", F.col("resume_mark").isNull().alias("full_load"),
                      "marks_stored")


def resume_mark(marks: DataFrame, connector: str) -> dt.datetime | None:
    """The resume mark of one connector as a value (one small row reaches the driver)."""
    row = latest_marks(marks.where(F.col("connector") == connector)).select("resume_mark").first()
    return row[0] if row else None


def changed_between(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows with ``lo < column <= hi``; a null bound is open.  With literal bounds the filter
    reaches the scan (Parquet row-group statistics, or the JDBC ``WHERE``)."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(column) > F.lit(lo).cast("timestamp"))
    if hi is not None:
        cond = cond & (F.col(column) <= F.lit(hi).cast("timestamp"))
    return df.where(cond)


def _micros(t: dt.datetime | None) -> int | None:
    return None if t is None else (_aware(t) - EPOCH) // dt.timedelta(microseconds=1)


def _time(micros: int | None) -> dt.datetime | None:
    return None if micros is None else EPOCH + dt.timedelta(microseconds=micros)


class MarkStore:
    """Where each connector's next poll goes on: its mark, the range it has open, and the next
    free offset in each partition of its topic.

    Only the present state is kept, so it stays as small after any number of polls.  ``seed``
    holds marks that were stored before ``folder`` was begun.
    """

    def __init__(self, spark: SparkSession, folder: str, seed: DataFrame | None = None):
        self.spark, self.seed = spark, seed
        self.state = StateFile(spark, folder)

    def _of(self, connector: str) -> dict:
        return self.state.read({}).get(connector, {})

    def _store(self, connector: str, **changes) -> None:
        state = self.state.read({})
        self.state.write(state | {connector: state.get(connector, {}) | changes})

    def resume(self, connector: str) -> dt.datetime | None:
        own = self._of(connector)
        if "mark" in own:
            return _time(own["mark"])
        return None if self.seed is None else resume_mark(self.seed, connector)

    def offsets(self, connector: str) -> dict[int, int]:
        """The next free offset in each partition.  It moves only together with the mark, so that a
        repeated range gets the same offsets."""
        return {int(p): n for p, n in self._of(connector).get("offsets", {}).items()}

    def record_range(self, connector: str, lo, hi) -> None:
        """Open a range; it stays open until ``store_mark``."""
        self._store(connector, open=[_micros(lo), _micros(hi)])

    def store_mark(self, connector: str, mark, offsets: dict[int, int] | None = None) -> None:
        self._store(connector, mark=_micros(mark), open=None, offsets=offsets or self.offsets(connector))

    def unfinished(self, connector: str) -> tuple | None:
        """The open range, if a run stopped before storing its mark."""
        left = self._of(connector).get("open")
        return None if left is None else (_time(left[0]), _time(left[1]))


def _aware(t: dt.datetime) -> dt.datetime:
    """Collected timestamps are naive local times; compare them as instants."""
    return t if t.tzinfo is not None else t.astimezone()


def range_name(lo, hi) -> str:
    """A range's bounds in microseconds since 1970 UTC."""
    return "_".join("none" if t is None else str(_micros(t)) for t in (lo, hi))


def range_folder(base: str, lo, hi) -> str:
    """A range's own folder, named by its bounds."""
    return f"{base.rstrip('/')}/range={range_name(lo, hi)}"


def poll(store: MarkStore, connector: str, rows: DataFrame, column: str, hi, out_base: str) -> DataFrame:
    """One incremental poll of ``rows`` past the connector's mark, up to ``hi``.

    Records the range, writes the extract to the range's own folder, then stores ``hi`` as
    the new mark.  A range that an earlier run recorded but did not finish is extracted
    first, into the same folder as before, so no row is lost or written twice.  A bound at or
    before the mark extracts nothing and never moves the mark back, and a poll that finds no
    change writes no extract.  Returns the rows of every range this poll wrote.

    The source is read once: a dynamic overwrite creates a range's folder only if it gets rows.
    """
    spark, written = rows.sparkSession, []

    def extract(lo, hi) -> None:
        changed, found = changed_between(rows, column, lo, hi), Observation()
        # Even a write without rows would create the topic's own folder, so look first while there is none.
        if list_folder(spark, out_base) is not None or not changed.isEmpty():
            store.record_range(connector, lo, hi)
            changed.observe(found, F.count(F.lit(1)).alias("rows")).select("*", F.lit(range_name(lo, hi)).alias("range")) \
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("range").parquet(out_base)
            if found.get["rows"]:
                written.append(range_folder(out_base, lo, hi))
        store.store_mark(connector, hi)

    left = store.unfinished(connector)
    if left:
        extract(*left)
    lo = store.resume(connector)
    if lo is None or (hi is not None and _aware(hi) > _aware(lo)):
        extract(lo, hi)
    return spark.read.schema(rows.schema).parquet(*written) if written else spark.createDataFrame([], rows.schema)


def publish(store: MarkStore, connector: str, rows: DataFrame, column: str, partition: Column, topic_dir: str,
            as_records: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Append the rows changed since the connector's mark to a topic folder and move the mark to the newest.

    ``partition`` is each row's log partition.  Within it, offsets follow each other without
    gaps in the order of ``column``, then ``id``, from the first free one in the store.  They depend only on
    the rows, so a range that a stopped run left open gets the same positions again.
    ``as_records`` turns rows with ``partition`` and ``offset`` into topic records.  A run that finds
    no change writes nothing.  Returns the records of this run.
    """
    spark, written = rows.sparkSession, []

    def write(lo, hi) -> None:
        scratch = new_run_dir(spark, "positions")
        changed = numbered(changed_between(rows, column, lo, hi).withColumn("partition", partition), ["partition"], [column, "id"], scratch)
        found = changed.groupBy("partition").agg(F.max("n").alias("n"), F.max(column).alias("newest")).collect()
        if found:
            first, newest = store.offsets(connector), hi or max(row.newest for row in found)
            store.record_range(connector, lo, newest)
            start = F.coalesce(F.create_map(*[F.lit(v) for item in (first or {-1: 0}).items() for v in item])[F.col("partition")], F.lit(0))
            path = range_folder(topic_dir, lo, newest)
            records = as_records(changed.withColumn("offset", start + F.col("position")).drop("position", "n"))
            records.write.mode("overwrite").parquet(path)
            written.append((path, records.schema))
            store.store_mark(connector, newest, first | {row.partition: first.get(row.partition, 0) + row.n for row in found})
        remove_run_dir(spark, scratch)

    left = store.unfinished(connector)
    if left:
        write(*left)
    write(store.resume(connector), None)
    if not written:
        return as_records(rows.limit(0).withColumn("partition", partition).withColumn("offset", F.lit(0).cast("long")))
    return spark.read.schema(written[0][1]).parquet(*[path for path, _ in written])
