"""Gap-based activity sessions, computed per time chunk so that one busy key never lands
in a single task.

A record opens a session when the gap to the key's previous record exceeds ``gap``.  The
previous record of a chunk's first record is found in a small per-chunk summary (greatest
time of each earlier chunk of the key), and session numbers are the running count of
openings: per-chunk counts are summed over earlier chunks in the summary, then continued
inside each chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(records: DataFrame, key: str = "key", ts: str = "ts", gap_seconds: int = 3600,
                 chunk: str = "day", tie_break: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per key and session: ``key, session_start, session_end, records``.  A gap of
    exactly ``gap_seconds`` stays in the session."""
    r = records.select(key, ts, *tie_break).withColumn("_chunk", F.date_trunc(chunk, ts))
    summary = r.groupBy(key, "_chunk").agg(F.max(ts).alias("_chunk_max"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_prior_max", F.max("_chunk_max").over(earlier))
    inside = Window.partitionBy(key, "_chunk").orderBy(ts, *tie_break)
    prev = F.coalesce(F.lag(ts).over(inside), F.col("_prior_max"))
    opens = F.col("_prev").isNull() | (F.unix_micros(ts) - F.unix_micros("_prev") > F.lit(gap_seconds * 1_000_000))
    flagged = r.join(summary.select(key, "_chunk", "_prior_max"), [key, "_chunk"]) \
        .withColumn("_prev", prev).withColumn("_open", opens.cast("int"))
    opened = flagged.groupBy(key, "_chunk").agg(F.sum("_open").alias("_n"))
    opened = opened.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = flagged.join(opened.select(key, "_chunk", "_before"), [key, "_chunk"]) \
        .withColumn("_session", F.col("_before") + F.sum("_open").over(
            inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(key, "_session").agg(
        F.min(ts).alias("session_start"), F.max(ts).alias("session_end"),
        F.count(F.lit(1)).alias("records")).select(key, "session_start", "session_end", "records")
