"""Locale numbers, barcodes, purchase times and Warsaw timestamps on small made-up rows."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.functions import numbers, times
from tillroll.operators import clean, joins
from tillroll.plans import pipelines
from tillroll.sources.tables import read_table


def _col(spark, values, dtype=T.StringType()):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", dtype)]))


def test_parse_decimal_locale_forms(spark):
    raw = ["12,50", "1 234,5", "1 000", "3.25", "-1", "0", "1 szt", "abc", "", None, "1,2,3", ",5"]
    out = _col(spark, raw).select(numbers.parse_decimal(F.col("v"), schemas.PRICE).alias("d")).collect()
    got = [r.d for r in out]
    assert got == [Decimal("12.5"), Decimal("1234.5"), Decimal("1000"), Decimal("3.25"), Decimal("-1"),
                   Decimal("0"), None, None, None, None, None, Decimal("0.5")]


def test_ean_text_string_and_number(spark):
    s = _col(spark, ["5901234567890.0", "590 123", "00123", "  ", None])
    got = [r.e for r in s.select(numbers.ean_text(F.col("v"), T.StringType()).alias("e")).collect()]
    assert got == ["5901234567890", "590123", "00123", None, None]
    d = _col(spark, [5901234567890.0, 12345678.0, None], T.DoubleType())
    got = [r.e for r in d.select(numbers.ean_text(F.col("v"), T.DoubleType()).alias("e")).collect()]
    assert got == ["5901234567890", "12345678", None]


def test_clean_time_forms(spark):
    raw = ["08:15:30", "8:5", "815", "0815", "123045", "7", "45", " 23:59 ", "24:00", "12:60", "junk", None, ""]
    got = [r.t for r in _col(spark, raw).select(times.clean_time(F.col("v")).alias("t")).collect()]
    assert got == ["08:15:30", "08:05:00", "08:15:00", "08:15:00", "12:30:45", "00:07:00", "00:45:00",
                   "23:59:00", None, None, None, None, None]


def test_day_first_dates(spark):
    raw = ["05.03.2025", "2025-03-05", "05/03/2025", "05-03-2025", "31.02.2025", "5.3.2025", "x", None]
    got = [r.d for r in _col(spark, raw).select(times.parse_day_first_date(F.col("v")).alias("d")).collect()]
    five = dt.date(2025, 3, 5)
    assert got == [five, five, five, five, None, None, None, None]


def test_build_timestamp_across_both_dst_changes(spark):
    rows = [("30.03.2025", "02:30:00"),   # spring gap: moves to 03:00
            ("26.10.2025", "02:30:00"),   # autumn repeated hour: ambiguous
            ("01.07.2025", "12:00:00"),   # summer time, UTC+2
            ("01.12.2025", "12:00:00"),   # winter time, UTC+1
            ("01.07.2025", "bad"),
            (None, "12:00")]
    df = spark.createDataFrame(rows, "purchase_date string, purchase_time string")
    out = clean.build_timestamp(df).collect()
    assert out[0].ts_local == dt.datetime(2025, 3, 30, 3, 0)
    assert out[0].ts == dt.datetime(2025, 3, 30, 1, 0)
    assert out[1].ts_local is None and out[1].ts is None
    assert out[2].ts == dt.datetime(2025, 7, 1, 10, 0)
    assert out[3].ts == dt.datetime(2025, 12, 1, 11, 0)
    assert out[4].ts_local is None and out[5].ts_local is None


def test_line_value_and_net_fallback(spark):
    df = spark.createDataFrame([("2", "3,50", "3,00"), ("1", None, "2,00"), (None, "1,00", None)],
                               "qty string, unit_price_gross string, unit_price_net string")
    typed = clean.cast_numbers(df)
    got = [r.line_value_gross for r in clean.with_line_value(typed).collect()]
    assert got == [Decimal("7.0000000"), None, None]


def test_line_cleaning_stays_compilable(spark, small_dir, capsys):
    """The JVM runs methods of more than 8000 bytes of code without compiling them, which makes every line slow."""
    lines = pipelines.typed_lines(read_table(spark, small_dir, "receipt_lines"), read_table(spark, small_dir, "slot_schedules"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        lines.select("*").explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_lines_without_times_are_not_parsed(spark):
    """A query of products and receipts alone reads no date, time or slot."""
    line = {"receipt_id": 1, "data_zakupu": "01.03.2025", "godzina_zakupu": "12:00:00", "linia_produktowa": "HOT DOG", "qty": "1"}
    raw = spark.createDataFrame([tuple(line.get(c) for c in schemas.RAW_RECEIPT_LINES.names)], schemas.RAW_RECEIPT_LINES)
    mapping = spark.createDataFrame([("HOT DOG", "hot dog", "hot dog", None, None, 0, True)], schemas.PRODUCT_MAPPING)
    products = joins.basket_products(pipelines.clean_receipts(raw, None, mapping=mapping))
    plan = products._jdf.queryExecution().optimizedPlan().toString()
    assert "_minute" not in plan and "_tz_hour" not in plan
    assert [tuple(r) for r in products.collect()] == [("fc", 1, "HOT DOG")]


def test_usual_and_other_forms_give_the_same(spark):
    rows = [("01.03.2025", "07:05:09", "12,50"), ("01.03.2025\n", "07:05:09\n", "12,50\n"), (" 2025-03-01", "070509", "1 2.5"),
            ("31.02.2025", "24:00:00", "1,2,3"), (None, None, None)]
    df = spark.createDataFrame(rows, "d string, t string, n string")
    got = df.select(times.parse_day_first_date(F.col("d")), times.clean_time(F.col("t")), numbers.parse_decimal(F.col("n"), schemas.PRICE)).collect()
    assert [tuple(r) for r in got] == [(dt.date(2025, 3, 1), "07:05:09", Decimal("12.5000"))] * 3 + [(None, None, None)] * 2


def test_packaging_words_are_plain_text(spark):
    df = spark.createDataFrame([("TORBA A.B",), ("AXB",), (None,)], "p string")
    assert [r[0] for r in df.select(clean.is_non_product(F.col("p"), ["a.b"])).collect()] == [True, False, False]
    assert [r[0] for r in df.select(clean.is_non_product(F.col("p"), [])).collect()] == [False] * 3
