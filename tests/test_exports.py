import json

import pytest

from tallyline.plans import event_log as ev
from tallyline.plans import exports as ex
from tallyline.plans.topics import with_record_name
from tallyline.sources.avro import DOCUMENT_AVRO_SCHEMA, read_avro, write_named_values
from tallyline.sources.tables import read_table
from tests.helpers import assert_same, duck, tables_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_merge_items_reduce(spark, scale):
    tdir = tables_dir(scale)
    assert_same(ev.merge_items_reduce(spark, tdir), duck(tdir), ev.MERGED_LOG_RECORDS_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_avro_round_trip(spark, scale, tmp_path):
    tdir = tables_dir(scale)
    out = str(tmp_path / "avro")
    assert_same(ex.avro_write(spark, tdir, output_dir=out), duck(tdir), ex.AVRO_RECORDS_SQL)
    assert_same(ex.avro_read(spark, out), duck(tdir), ex.AVRO_RECORDS_SQL)
    files = [p for p in (tmp_path / "avro").iterdir() if p.suffix == ".avro"]
    header = files[0].read_bytes().split(b"avro.schema", 1)[1]
    header = header[header.index(b"{"):]
    schema, _ = json.JSONDecoder().raw_decode(header.decode("utf-8", "replace"))
    assert schema["name"] == "InvoiceAggregate"
    assert not any(isinstance(f["type"], list) for f in schema["fields"])
    published = read_avro(spark, out, DOCUMENT_AVRO_SCHEMA)
    assert published.columns == ["id", "code", "items", "created_at", "last_updated_at"]
    assert published.where("id IS NOT NULL").count() == ex.avro_read(spark, out).count()


def test_avro_values_carry_the_record_name(spark, tmp_path):
    events = with_record_name(read_table(spark, tables_dir("sf0.001"), "invoice_events"), "Invoice", "shop")
    write_named_values(events, str(tmp_path / "v"))
    header = next((tmp_path / "v").glob("*.avro")).read_bytes()[:600]
    assert b'"name":"Invoice","namespace":"shop"' in header


@pytest.mark.parametrize("scale", SCALES)
def test_backup_by_day(spark, scale, tmp_path):
    tdir = tables_dir(scale)
    assert_same(ex.event_log_backup(spark, tdir, output_dir=str(tmp_path / "b")), duck(tdir), ex.BACKUP_ROWS_SQL)
    assert all(p.name.startswith("day=") for p in (tmp_path / "b").iterdir() if p.is_dir())


@pytest.mark.parametrize("scale", SCALES)
def test_json_lines_parse_to_the_values(spark, scale, tmp_path):
    tdir = tables_dir(scale)
    got = {(r["partition"], r["offset"]): json.loads(r["json"])
           for r in ex.topic_json_export(spark, tdir, output_dir=str(tmp_path / "j")).collect()}
    rows = duck(tdir).execute(
        'SELECT "partition", "offset", value.id, value.code, coalesce(value.items, []), '
        "epoch_ms(value.created_at), epoch_ms(value.last_updated_at) FROM invoice_documents").fetchall()
    assert len(got) == len(rows)
    for p, o, i, c, items, cm, um in rows:
        assert got[(p, o)] == {"id": i, "code": c, "items": [dict(x) for x in items],
                               "created_at": cm, "last_updated_at": um}
    lines = (tmp_path / "j" / "lines")
    assert sum(1 for f in lines.glob("part-*") for _ in open(f, encoding="utf-8")) == len(rows)


def test_merge_rule_cases(spark):
    from pyspark.sql import functions as F
    from tallyline.operators.fold import merge_documents
    from tallyline.schemas import DOCUMENT_VALUE

    def doc(h, items):
        return (h, "c", None if items is None else [(x, x) for x in items], None, None)

    cases = {
        "all_empty": [doc("h1", []), doc("h2", [])],
        "replace_empty": [doc("h1", []), doc("h2", ["a"])],
        "ignore_empty": [doc("h1", ["a"]), doc("h2", [])],
        "null_is_empty": [doc("h1", ["a"]), doc("h2", None)],
        "first_item_only": [doc("h1", ["a", "b"]), doc("h2", ["c", "d"])],
        "repeat": [doc("h1", ["a"]), doc("h1", ["a", "b"])],
    }
    rows = [(k, i, v) for k, vs in cases.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, f"key string, ord int, value {DOCUMENT_VALUE.simpleString()}")
    got = {r.key: (r.id, [x.name for x in r["items"]]) for r in merge_documents(df, ["key"], ["ord"]).collect()}
    assert got == {"all_empty": ("h2", []), "replace_empty": ("h2", ["a"]), "ignore_empty": ("h1", ["a"]),
                   "null_is_empty": ("h1", ["a"]), "first_item_only": ("h1", ["a", "b", "c"]),
                   "repeat": ("h1", ["a", "a"])}
