"""Reports over a few made-up lines, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import audit, baskets, copurchase, stats
from tillroll.plans import jobs

SATURDAY, SUNDAY = dt.datetime(2025, 3, 1, 8, 15), dt.datetime(2025, 3, 2, 23, 0)

# basket, local time, slot, product line, quantity, value, prepared food: with a repeated line, a line
# without a basket, and missing quantity, value, product or flag
LINES = [
    (1, SATURDAY, 1, "HOT DOG", "1", "5", True),
    (1, SATURDAY, 1, "KAWA LATTE", "2", "14", True),
    (1, SATURDAY, 2, "WODA", "1", "3", False),
    (1, SATURDAY, 1, "TORBA PAPIEROWA", "1", "0.5", False),
    (2, SUNDAY, 2, "WODA", "3", "9", False),
    (2, SUNDAY, 2, "WODA", "3", "9", False),
    (3, SUNDAY, 1, "HOT DOG", None, None, True),
    (3, SUNDAY, 1, "BATON", "2", "4", False),
    (3, SUNDAY, 1, None, "1", "1", None),
    (None, SUNDAY, 2, "HOT DOG", "1", "5", True),
    (4, None, None, "WODA", "1", "2", False),
]

# receipt, slot, product, quantity, value, prepared food
SALES = [
    (1, "A", "HOT DOG", "2", "10", True),
    (1, "A", "COLA", "1", "3", False),
    (2, "B", "HOT DOG", "1", "5", True),
    (2, "B", "ZAPIEKANKA", "1", "5", True),
    (2, "B", "COLA", "1", "3", False),
    (3, "B", "CHLEB", "1", "4", False),
    (None, None, "CHLEB", None, None, False),
]


@pytest.fixture(scope="module")
def lines(spark):
    df = spark.createDataFrame(LINES, "basket_id long, ts_local timestamp_ntz, slot_id int, product_line string, q string, "
                                      "v string, is_food_corner_auto boolean")
    return df.select("*", F.col("ts_local").cast("timestamp").alias("ts"), F.col("q").cast("decimal(12,3)").alias("qty"),
                     F.col("v").cast("decimal(27,7)").alias("line_value_gross"), F.col("product_line").alias("product_name"),
                     F.when(F.col("slot_id") == 1, "morning").when(F.col("slot_id") == 2, "night").alias("slot_label"))


@pytest.fixture(scope="module")
def sales(spark):
    df = spark.createDataFrame(SALES, "receipt_id long, slot string, product string, q string, v string, is_fc boolean")
    return df.select("*", F.col("q").cast("decimal(12,3)").alias("qty"), F.col("v").cast("decimal(27,7)").alias("line_value_gross"))


def rows(df, *cols):
    """Rows as a set of plain values; decimals become floats."""
    picked = df.select(*cols) if cols else df
    plain = [tuple(float(v) if type(v).__name__ in ("Decimal", "float") else v for v in r) for r in picked.collect()]
    assert len(plain) == len(set(plain))
    return {tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in plain}


def test_baskets_and_headline_figures(lines):
    assert rows(baskets.baskets(lines), "basket_id", "basket_value", "items", "has_fc") == {
        (1, 22.5, 5.0, True), (2, 18.0, 6.0, False), (3, 5.0, 3.0, True), (4, 2.0, 1.0, False)}
    assert rows(baskets.kpi_overview(lines)) == {(4, 2, 0.5, 11.875, round(24 / 52.5, 6))}
    assert rows(baskets.monthly_kpis(lines), "month", "baskets_total", "baskets_with_fc") == {("2025-03", 3, 2)}


def test_slot_reports(lines):
    assert rows(baskets.slot_kpis(lines)) == {(1, "morning", 2, 12.25, 3.5), (2, "night", 2, 10.5, 3.5)}
    assert rows(baskets.fc_basket_share_by_slot(lines)) == {(1, "morning", 2, 1.0), (2, "night", 2, 0.0)}
    assert rows(baskets.fc_weekday_slot_counts(lines)) == {
        ("Saturday", "morning", 2), ("Saturday", "night", 0), ("Sunday", "morning", 1), ("Sunday", "night", 1)}
    grid = baskets.fc_share_by_time_bin(baskets.baskets(lines))
    assert grid.count() == 7 * 48
    assert rows(grid.where("baskets > 0")) == {("Saturday", 8.25, 1, 1.0), ("Sunday", 22.75, 2, 0.5)}


def test_audit_figures(lines):
    assert rows(audit.daily_totals(lines)) == {(SATURDAY.date(), 4, 22.5), (SUNDAY.date(), 6, 28.0)}
    assert rows(audit.value_by_product_line(lines, 2)) == {("WODA", 23.0), ("KAWA LATTE", 14.0)}
    assert rows(audit.top_values(lines, [("product_line", "line")], 2)) == {("line", "WODA", 4, 1), ("line", "HOT DOG", 3, 2)}
    coverage = audit.mapping_coverage(lines).first()
    assert (round(coverage.line_coverage * 11), round(coverage.fc_rate * 11)) == (10, 4)
    assert rows(audit.unmapped_examples(lines, line_col="product_line", name_col="product_name")) == {(None, None)}


def test_sales_mixes(sales):
    assert rows(baskets.fc_sales_by_slot(sales)) == {("A", 10.0, 2.0, 1), ("B", 10.0, 2.0, 1)}
    share = round(20 / 26, 6)
    assert rows(baskets.fc_basket_mix(sales)) == {
        ("FC items", 20.0, 4.0, share, round(4 / 6, 6)), ("Non-FC items", 6.0, 2.0, round(6 / 26, 6), round(2 / 6, 6))}
    assert rows(baskets.fc_share_per_receipt(sales)) == {
        (1, 13.0, 10.0, share, True), (2, 13.0, 10.0, share, True), (3, 4.0, 0.0, 0.0, False)}
    assert rows(baskets.fc_product_slot_share(sales)) == {
        ("HOT DOG", "A", 10.0, round(2 / 3, 6)), ("HOT DOG", "B", 5.0, round(1 / 3, 6)),
        ("ZAPIEKANKA", "A", 0.0, 0.0), ("ZAPIEKANKA", "B", 5.0, 1.0)}
    assert rows(baskets.legacy_slot_kpis(sales, night_label="B")) == {
        ("all", "A", 1, 13.0, 3.0), ("all", "B", 2, 8.5, 2.0), ("no_night", "A", 1, 13.0, 3.0)}


def test_anchor_copurchases(sales):
    assert rows(copurchase.anchor_copurchases(sales)) == {
        ("HOT DOG", "COLA", 2), ("HOT DOG", "ZAPIEKANKA", 1), ("ZAPIEKANKA", "COLA", 1), ("ZAPIEKANKA", "HOT DOG", 1)}
    assert rows(copurchase.any_anchor_copurchases(sales)) == {("COLA", 2)}


def test_distributions(spark):
    values = spark.createDataFrame([(v,) for v in (1.0, 2.0, 3.0, 4.0, 100.0, None)], "v double")
    assert rows(stats.box_stats(values, "v"), "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers") == {
        (5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)}
    assert rows(stats.histogram(values.where("v < 4"), "v", 2)) == {(1, 1.0, 2.0, 1), (2, 2.0, 3.0, 2)}


def test_weekday_counts_read_the_lines_once(spark, lines, tmp_path):
    path = str(tmp_path / "lines")
    lines.write.parquet(path)
    counts = baskets.fc_weekday_slot_counts(spark.read.parquet(path))
    assert not [f for f in counts.inputFiles() if path in f]
    assert sum(r.lines for r in counts.collect()) == lines.where("is_food_corner_auto and ts_local is not null and slot_label is not null").count()


def test_clean_job_reports_days_from_the_written_table(spark, monkeypatch, tmp_path):
    """Lines are cleaned once: daily totals read the table that the job has written."""
    line = {"receipt_id": 1, "data_zakupu": "01.03.2025", "godzina_zakupu": "12:00:00", "linia_produktowa": "HOT DOG", "qty": "2",
            "cena_jednostkowa_brutto": "3,50", "source_file": "a_2025_03.csv"}
    raw = spark.createDataFrame([tuple(line.get(c) for c in schemas.RAW_RECEIPT_LINES.names)], schemas.RAW_RECEIPT_LINES)
    menu = spark.createDataFrame([(1, "Hot dogs", "Hot dog", "food")], "menu_ord int, menu_category string, menu_item string, fc_type string")
    schedules = spark.createDataFrame([("main", 1, 1, "day", "06:00", "22:00", "Europe/Warsaw")],
                                      "schedule string, range_ord int, slot_id int, label string, start_time string, end_time string, time_zone string")
    read, daily_totals = [], audit.daily_totals
    monkeypatch.setattr(audit, "daily_totals", lambda lines: read.extend(lines.inputFiles()) or daily_totals(lines))
    fact = jobs.clean_receipts_job(raw, menu, schedules, str(tmp_path), "2025-03-02")
    assert read and all("/clean_lines_2025-03-02" in f for f in read)
    assert [(str(r["date"]), float(r["line_value_gross"])) for r in fact.collect()] == [("2025-03-01", 7.0)]
