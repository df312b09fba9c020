"""Record schemas, topic names and source names of the invoice pipeline."""

from pyspark.sql import types as T

# Topic and connector names used by the pipeline.
INVOICE_TOPIC = "source-mysql-invoice"
ITEM_TOPIC = "source-mysql-invoice-item"
OUTPUT_TOPIC = "invoices-event-log"
INVOICE_SOURCE = "invoices-source"
ITEM_SOURCE = "invoice-items-source"
TOPIC_PREFIX = "source-mysql-"
LOG_PARTITIONS = 6

# Record names of the published value schemas.
INVOICE_RECORD = "Invoice"
ITEM_RECORD = "InvoiceItem"
DOCUMENT_RECORD = "InvoiceAggregate"
DOCUMENT_ITEM_RECORD = "InvoiceAggregateItem"

INVOICE_VALUE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("last_updated_at", T.TimestampType()),
])

ITEM_VALUE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("invoice_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("last_updated_at", T.TimestampType()),
])

DOCUMENT_ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])
ITEMS = T.ArrayType(DOCUMENT_ITEM)

DOCUMENT_VALUE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("items", ITEMS),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("last_updated_at", T.TimestampType()),
])


def topic_schema(value: T.StructType) -> T.StructType:
    """The envelope of one keyed topic record."""
    return T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", value),
    ])


DELETION_EVENT = topic_schema(T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("deleted_at", T.TimestampType()),
]))
INVOICE_EVENT = topic_schema(INVOICE_VALUE)
ITEM_EVENT = topic_schema(ITEM_VALUE)
DOCUMENT_EVENT = topic_schema(DOCUMENT_VALUE)

INVOICE_FIELDS = [f.name for f in INVOICE_VALUE.fields]
ITEM_FIELDS = [f.name for f in ITEM_VALUE.fields]
DOCUMENT_FIELDS = [f.name for f in DOCUMENT_VALUE.fields]
