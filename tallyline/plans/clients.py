"""Invoice documents of an order system, completed with the data of their clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.columns import array_default_empty, item_struct
from tallyline.sources.tables import read_table


def with_clients(invoices: DataFrame, items: DataFrame, clients: DataFrame) -> DataFrame:
    """One document per row of ``invoices``, with its items and its client's columns.

    ``invoices`` has ``number, client_id``, ``items`` has ``number, line, name`` and ``clients``
    has ``client_id`` and any columns to add.  Items are ordered by line, then name, nulls
    first; repeated ones stay.  An invoice with a null or unknown client, or without items, is kept.
    """
    lists = items.groupBy("number").agg(F.array_sort(F.collect_list(F.struct("line", "name"))).alias("lines"))
    own_id = F.col("number").cast("string")
    named = F.transform("lines", lambda line: item_struct(own_id, line["name"]))
    return invoices.join(lists, "number", "left").join(clients, "client_id", "left").select(
        own_id.alias("id"), "client_id", *[c for c in clients.columns if c != "client_id"],
        array_default_empty(named).alias("items"))


def invoices_with_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order as an invoice document with its client's name and segment.

    The order's lines are the items, named by their part; a line without a known part has a null name.
    """
    orders = read_table(spark, tables_dir, "orders").select(F.col("o_orderkey").alias("number"), F.col("o_custkey").alias("client_id"))
    parts = read_table(spark, tables_dir, "part").select(F.col("p_partkey").alias("l_partkey"), F.col("p_name").alias("name"))
    lines = read_table(spark, tables_dir, "lineitem").join(parts, "l_partkey", "left") \
        .select(F.col("l_orderkey").alias("number"), F.col("l_linenumber").alias("line"), "name")
    clients = read_table(spark, tables_dir, "customer").select(
        F.col("c_custkey").alias("client_id"), F.col("c_name").alias("client_name"), F.col("c_mktsegment").alias("client_segment"))
    return with_clients(orders, lines, clients)


# ------------------------------------------------------ result statements (DuckDB SQL)

INVOICES_WITH_CLIENTS_SQL = """
WITH i AS (
  SELECT l_orderkey, list({'id': l_orderkey::VARCHAR, 'name': p_name} ORDER BY l_linenumber NULLS FIRST, p_name NULLS FIRST) AS items
  FROM lineitem LEFT JOIN part ON l_partkey = p_partkey
  GROUP BY l_orderkey
)
SELECT o_orderkey::VARCHAR AS id, o_custkey AS client_id, c_name AS client_name, c_mktsegment AS client_segment,
  coalesce(items, []) AS items
FROM orders LEFT JOIN i ON l_orderkey = o_orderkey LEFT JOIN customer ON c_custkey = o_custkey
"""
