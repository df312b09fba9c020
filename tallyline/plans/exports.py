"""Exports of the output log: Avro files, JSON lines and a day-partitioned backup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.columns import array_default_empty, epoch_millis, from_epoch_millis
from tallyline.session import new_run_dir
from tallyline.sources.avro import KEYED_DOCUMENT_AVRO_SCHEMA, read_avro, write_avro
from tallyline.sources.tables import read_table


def to_millis(c):
    """A time cut to whole milliseconds, as ``timestamp-millis`` stores it."""
    return from_epoch_millis(epoch_millis(c))


def documents_for_avro(docs: DataFrame) -> DataFrame:
    """Log records shaped as the Avro document record: items never null, millisecond times."""
    return docs.select(
        F.col("value.id").alias("id"), F.col("value.code").alias("code"),
        array_default_empty("value.items").alias("items"),
        to_millis("value.created_at").alias("created_at"),
        to_millis("value.last_updated_at").alias("last_updated_at"), "key")


def encoded_rows(records: DataFrame) -> DataFrame:
    return records.select("key", "id", "code", "items", epoch_millis("created_at").alias("created_ms"),
                          epoch_millis("last_updated_at").alias("updated_ms"))


def export_avro(docs: DataFrame, path: str) -> None:
    write_avro(documents_for_avro(docs), path, KEYED_DOCUMENT_AVRO_SCHEMA)


def load_avro_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read document Avro files with the document schema: nested items, millisecond times."""
    return encoded_rows(read_avro(spark, path, KEYED_DOCUMENT_AVRO_SCHEMA))


def avro_write(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export the document log as Avro files and return the records as encoded."""
    out = output_dir or f"{new_run_dir(spark, 'avro-export')}/documents"
    export_avro(read_table(spark, tables_dir, "invoice_documents"), out)
    return load_avro_documents(spark, out)


def avro_read(spark: SparkSession, avro_dir: str) -> DataFrame:
    """Load document Avro files (written by ``avro_write``) back into typed rows."""
    return load_avro_documents(spark, avro_dir)


def topic_json_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Render each output-log record's value as one JSON line (times as epoch milliseconds,
    null items as ``[]``), write the lines, and return them with their position and key."""
    docs = read_table(spark, tables_dir, "invoice_documents")
    value = F.struct(F.col("value.id").alias("id"), F.col("value.code").alias("code"),
                     array_default_empty("value.items").alias("items"),
                     epoch_millis("value.created_at").alias("created_at"),
                     epoch_millis("value.last_updated_at").alias("last_updated_at"))
    lines = docs.select("partition", "offset", "key", F.to_json(value).alias("json"))
    out = output_dir or f"{new_run_dir(spark, 'json-export')}/invoices-event-log"
    lines.write.mode("overwrite").parquet(f"{out}/indexed")
    lines.select("json").write.mode("overwrite").text(f"{out}/lines")
    return spark.read.parquet(f"{out}/indexed")


def backup_by_day(docs: DataFrame, path: str) -> None:
    """Write the log partitioned by UTC record day; rewriting a day replaces only that day."""
    docs.withColumn("day", F.to_date("ts")).write.option("partitionOverwriteMode", "dynamic") \
        .mode("overwrite").partitionBy("day").parquet(path)


def event_log_backup(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Back up the output log to one folder per record day and return the backed-up rows."""
    out = output_dir or f"{new_run_dir(spark, 'log-backup')}/invoices-event-log"
    backup_by_day(read_table(spark, tables_dir, "invoice_documents"), out)
    return spark.read.parquet(out).select("partition", "offset", "key", "ts", "day", "value.*")


# ------------------------------------------------------ result statements (DuckDB SQL)

AVRO_RECORDS_SQL = """
SELECT key, value.id AS id, value.code AS code,
  coalesce(value.items, []::STRUCT(id VARCHAR, name VARCHAR)[]) AS items,
  epoch_ms(value.created_at) AS created_ms, epoch_ms(value.last_updated_at) AS updated_ms
FROM invoice_documents
"""

BACKUP_ROWS_SQL = """
SELECT "partition", "offset", key, ts, CAST(ts AS DATE) AS day, value.id AS id, value.code AS code,
  value.items AS items, value.created_at AS created_at, value.last_updated_at AS last_updated_at
FROM invoice_documents
"""
