"""File sources and sinks: exports in two encodings, report round trips, the clean table and landing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tillroll.functions import text
from tillroll.operators import clean
from tillroll.plans import jobs
from tillroll.plans import queries as q
from tillroll.session import materialize
from tillroll.sources import files


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="tillroll-files-")


def test_read_receipt_files_binds_by_header_and_encoding(spark):
    folder = _fresh()
    # made-up export lines with Polish letters, written in two encodings and two column orders
    utf = "Id Paragonu,Nazwa Produktu,Ilość\n1,Zapiekanka z serem,1\n2,Kawa duża,\"2,5\"\n"
    cp = "nazwa_produktu;x\n".replace(";x", ",ilosc,id_paragonu") + "Żurek,1,3\nPączek różany,2,4\n"
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write(utf)
    with open(os.path.join(folder, "b.csv"), "w", encoding="cp1250") as f:
        f.write(cp)
    df = files.read_receipt_files(spark, folder)
    rows = {(r.receipt_id, r.product_name, r.qty) for r in df.collect()}
    assert rows == {("1", "Zapiekanka z serem", "1"), ("2", "Kawa duża", "2,5"),
                    ("3", "Żurek", "1"), ("4", "Pączek różany", "2")}


def test_report_round_trip_keeps_values_and_types(spark):
    df = spark.createDataFrame(
        [(dt.date(2025, 3, 1), 3, Decimal("12.5000000"), "a,b \"q\"", ["x", "y"], 0.1),
         (None, None, None, "", [], None),
         (dt.date(2025, 3, 2), 1, Decimal("-1.0000000"), None, None, 1e-9)],
        "date date, lines bigint, value decimal(38,7), note string, tags array<string>, share double")
    path, rows = files.write_report(df.orderBy(F.col("date").asc_nulls_first()), _fresh() + "/r.csv")
    assert rows == 3 and os.path.isfile(path)
    back = files.read_report(spark, path, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    with pytest.raises(FileExistsError):
        files.write_report(df, path)


def test_quoted_fields_and_odd_exports(spark):
    folder = _fresh()
    assert files.read_receipt_files(spark, folder).count() == 0
    # made-up export lines with quotes, commas, line breaks and a replacement character inside fields
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write('nazwa_produktu,ilosc\n"Baton ""Max"", duzy",2\n"Kawa\nduza",1\nSok \ufffd żółty,3\n')
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8") as f:
        f.write("nazwa_produktu,ilosc\nWoda,4\n")
    df = files.read_receipt_files(spark, folder)
    assert {(r.product_name, r.qty) for r in df.collect()} == {
        ('Baton "Max", duzy', "2"), ("Kawa\nduza", "1"), ("Sok \ufffd żółty", "3"), ("Woda", "4")}
    assert {os.path.basename(r.source_path) for r in df.collect()} == {"a.csv", "b.csv"}


def test_each_run_is_read_back(spark, small_dir):
    facts = materialize(q._facts(spark, small_dir).limit(20))
    root = _fresh() + "/out"
    for run, rows in (("2025-11-01", 1), ("2025-11-01", 5), ("2025-11-02", 7)):
        files.write_clean_table(facts.limit(rows), root, run)
        assert files.read_clean_table(spark, root, run).count() == rows
        assert files.read_clean_table(spark, root, "2030-01-01").count() == rows
    assert files.read_clean_table(spark, root, "2025-11-01").count() == 5
    # a folder that a write left half done
    facts.write.parquet(root + "/clean_lines_2025-11-02.parquet/v9")
    os.remove(root + "/clean_lines_2025-11-02.parquet/v9/_SUCCESS")
    assert files.read_clean_table(spark, root, "2025-11-02").count() == 7


def test_text_folds_drop_separate_accents(spark):
    name = unicodedata.normalize("NFD", "Żurek świąteczny")
    row = spark.createDataFrame([(name,)], "n string").select(text.normalize_text(F.col("n")), text.fold_text(F.col("n"))).first()
    assert tuple(row) == ("zurek swiateczny", "zurek swiateczny")


def test_an_empty_schedule_gives_no_slot(spark):
    df = spark.sql("select timestamp_ntz '2025-03-01 10:00:00' as ts_local")
    assert clean.assign_slots(df, []).first().slot_id is None and clean.assign_slots(df).first().slot_id is not None


def test_mapping_is_written_as_table_and_csv(spark):
    root = _fresh()
    mapping = spark.createDataFrame([("A", 70), ("B", None)], "product_raw string, score int")
    assert jobs.write_mapping(mapping, root, "2025-11-01").count() == 2
    written = next(p for p in os.listdir(root) if p.endswith(".csv"))
    assert files.read_report(spark, f"{root}/{written}", mapping.schema).count() == 2


def test_land_tables_rejects_incomplete_menu_rows(spark, odd_dir):
    raw = spark.read.parquet(os.path.join(odd_dir, "receipt_lines.parquet"))
    menu = spark.createDataFrame([("Hot dog", " HOT DOG ", "food", 1), ("Kawa", None, "bev", 2),
                                  (None, "Latte", "bev", 3), ("Kawa", "Latte", "bev", 4)],
                                 "menu_category string, menu_item string, fc_type string, menu_ord int")
    root = _fresh() + "/landed"
    landed, rejected = files.land_tables(raw, menu, root)
    assert rejected == 2
    assert sorted(tuple(r) for r in landed.collect()) == [("Hot dog", " HOT DOG ", "food", 1),
                                                         ("Kawa", "Latte", "bev", 4)]
    lines = spark.read.parquet(root + "/receipt_lines")
    assert lines.count() == raw.count()
    assert dict(lines.dtypes)["receipt_id"] == "bigint"
    again, _ = files.land_tables(raw.limit(1), menu, root)
    assert spark.read.parquet(root + "/receipt_lines").count() == raw.count() and again.count() == 2
