"""Avro files with the published document schema.

Spark ships Avro as an external module; when the short name ``avro`` is not registered the
file format is addressed by its class name, which the installed Spark includes.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from tallyline.schemas import DOCUMENT_ITEM_RECORD, DOCUMENT_RECORD

AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")

# The published document record: every field required, items default to an empty list,
# times as timestamp-millis.
DOCUMENT_AVRO_SCHEMA = {
    "type": "record", "name": DOCUMENT_RECORD, "namespace": "tallyline",
    "fields": [
        {"name": "id", "type": "string"},
        {"name": "code", "type": "string"},
        {"name": "items", "default": [], "type": {"type": "array", "items": {
            "type": "record", "name": DOCUMENT_ITEM_RECORD,
            "fields": [{"name": "id", "type": "string"}, {"name": "name", "type": "string"}]}}},
        {"name": "created_at", "type": {"type": "long", "logicalType": "timestamp-millis"}},
        {"name": "last_updated_at", "type": {"type": "long", "logicalType": "timestamp-millis"}},
    ],
}

# The same record with the log key.  Readers with the published schema skip the extra field.
KEYED_DOCUMENT_AVRO_SCHEMA = DOCUMENT_AVRO_SCHEMA | {
    "fields": [*DOCUMENT_AVRO_SCHEMA["fields"], {"name": "key", "type": "string", "default": ""}]}


def avro_format(spark: SparkSession) -> str:
    for fmt in AVRO_FORMATS:
        try:
            spark._jvm.org.apache.spark.sql.execution.datasources.DataSource.lookupDataSource(
                fmt, spark._jsparkSession.sessionState().conf())
            return fmt
        except Exception:
            continue
    raise RuntimeError("no Avro file format available in this Spark installation")


def write_avro(df: DataFrame, path: str, schema: dict, mode: str = "overwrite") -> None:
    df.write.mode(mode).format(avro_format(df.sparkSession)) \
        .option("avroSchema", json.dumps(schema)).save(path)


def write_named_values(records: DataFrame, path: str) -> None:
    """Write the values of topic records as Avro records, named as the value column's metadata says."""
    name = records.schema["value"].metadata
    records.select("value.*").write.format(avro_format(records.sparkSession)) \
        .option("recordName", name["record_name"]).option("recordNamespace", name["record_namespace"]).save(path)


def read_avro(spark: SparkSession, path: str, schema: dict | None = None) -> DataFrame:
    reader = spark.read.format(avro_format(spark))
    if schema is not None:
        reader = reader.option("avroSchema", json.dumps(schema))
    return reader.load(path)
