"""Keyed topic logs stored as files: records of ``topic, partition, offset, key, ts, value``.

A topic is a folder of Parquet files.  A record's identity is ``(topic, partition, offset)``;
rows repeating it are copies of one delivery and count once.  A redelivery gets a new
offset and counts as its own record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.sources.tables import read_table, stream_path

RECORD_ID = ["topic", "partition", "offset"]


def read_topic(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def read_topic_stream(spark: SparkSession, path: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic folder (or glob) as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      schema: T.StructType) -> DataFrame:
    return read_topic_stream(spark, stream_path(tables_dir, name), schema)


def require_fields(df: DataFrame, expected: T.StructType, what: str) -> DataFrame:
    """Fail fast when a topic lacks a declared field or carries it with another type.
    Extra fields are allowed (they are projected away by the jobs)."""
    have = {f.name: f.dataType for f in df.schema.fields}
    for f in expected.fields:
        if f.name not in have:
            raise ValueError(f"{what}: missing field {f.name}")
        if isinstance(f.dataType, T.StructType):
            if not isinstance(have[f.name], T.StructType):
                raise ValueError(f"{what}: field {f.name} is not a record")
            inner = {g.name: g.dataType for g in have[f.name].fields}
            for g in f.dataType.fields:
                if inner.get(g.name) != g.dataType:
                    raise ValueError(f"{what}: field {f.name}.{g.name} is not {g.dataType.simpleString()}")
        elif have[f.name] != f.dataType:
            raise ValueError(f"{what}: field {f.name} is not {f.dataType.simpleString()}")
    return df


def unique_records(df: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    ``extra_keys`` adds columns that copies share anyway (such as ``key``), so that a
    caller that has already hash-partitioned on them dedupes without another shuffle.
    """
    return df.dropDuplicates(list(extra_keys or []) + RECORD_ID)


def value_complete(value_fields: list[str], value_col: str = "value") -> Column:
    """True when the value and all its fields are set."""
    cond = F.col(value_col).isNotNull()
    for f in value_fields:
        cond = cond & F.col(f"{value_col}.{f}").isNotNull()
    return cond


def valid_records(df: DataFrame, value_fields: list[str]) -> DataFrame:
    """Records the join accepts: a key, a time and a complete value."""
    return df.where(F.col("key").isNotNull() & F.col("ts").isNotNull()
                    & value_complete(value_fields))


def flatten_value(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Envelope columns followed by the value's fields as top-level columns."""
    keep = keep if keep is not None else ["topic", "partition", "offset", "key", "ts"]
    return df.select(*keep, "value.*")


def write_topic(df: DataFrame, path: str, mode: str = "append", partition_by=None) -> None:
    """Append records to a topic folder."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
