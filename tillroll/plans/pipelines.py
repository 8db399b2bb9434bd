"""Line-level pipelines shared by the reports: raw receipts to clean lines, workbook lines to
legacy lines. Everything here is narrow except the product mapping, which works on distinct
products and is joined back as a checked dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import presets, schemas
from tillroll.functions import numbers, text
from tillroll.operators import clean, joins, match
from tillroll.session import store


def typed_lines(raw: DataFrame, schedules: DataFrame | None = None, any_valid_time: bool | None = None) -> DataFrame:
    """Raw receipt lines -> clean names, decimals, local timestamp, calendar date, slot, line value."""
    schemas.require_columns(raw, schemas.RAW_REQUIRED, "receipt lines", normalise=True)
    lines = clean.cast_numbers(clean.normalize_columns(raw))
    tz = presets.MAIN_TIME_ZONE if schedules is None else clean.schedule_time_zone(schedules, "main")
    ranges = None if schedules is None else clean.slot_ranges(schedules, "main")
    lines = clean.build_timestamp(lines, tz, any_valid_time=any_valid_time)
    lines = clean.assign_slots(lines, ranges).withColumn("date", F.col("ts_local").cast("date"))
    return clean.with_line_value(lines).withColumn("basket_id", F.col("receipt_id"))


def product_mapping(raw: DataFrame, menu: DataFrame, threshold: int = presets.FC_MATCH_THRESHOLD) -> DataFrame:
    """The main product mapping over distinct raw product lines, materialised once."""
    lines = clean.normalize_columns(raw)
    return store(match.map_products(lines, menu, threshold))


def clean_receipts(raw: DataFrame, menu: DataFrame, schedules: DataFrame | None = None,
                   threshold: int = presets.FC_MATCH_THRESHOLD, mapping: DataFrame | None = None,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Raw landed lines -> the typed, slotted, FC-labelled fact table (one row per raw row).

    ``keep`` names extra input columns carried through unchanged after the fact columns.
    A line whose date or time can't be read has no timestamp, even if no line has one.
    """
    m = product_mapping(raw, menu, threshold) if mapping is None else mapping
    lines = joins.attach_mapping(typed_lines(raw, schedules, any_valid_time=True), m, "product_line", null_empty_keys=True)
    return lines.select(*schemas.CLEAN_LINE_COLUMNS, *keep)


def legacy_lines(invoice: DataFrame, schedules: DataFrame) -> DataFrame:
    """Workbook lines with the required fields, repaired product name, barcode digits, naive
    timestamp, legacy hour slot, decimals and line value (net fallback when gross is wholly null)."""
    lines = clean.drop_incomplete_lines(invoice)
    lines = lines.select(
        "id_paragonu",
        text.repair_mojibake(F.col("nazwa_produktu")).alias("product"),
        text.name_key(F.col("nazwa_produktu")).alias("name_key"),
        numbers.ean_text(F.col("ean"), invoice.schema["ean"].dataType).alias("ean"),
        clean.legacy_timestamp(F.col("data_zakupu"), F.col("godzina_zakupu")).alias("ts"),
        F.col("ilosc").try_cast(schemas.QTY).alias("qty"),
        F.col("cena_jednostkowa_brutto").try_cast(schemas.PRICE).alias("unit_price_gross"),
        F.col("cena_jednostkowa_netto").try_cast(schemas.PRICE).alias("unit_price_net"))
    lines = clean.assign_hour_slots(lines, clean.slot_ranges(schedules, "legacy"))
    return clean.with_line_value(lines, net_fallback=True).withColumn("ean_key", F.col("ean"))


def catalog_matches(invoice: DataFrame, menu: DataFrame, schedules: DataFrame,
                    threshold: float = presets.HYBRID_MATCH_THRESHOLD) -> DataFrame:
    """Legacy catalogue matched to the menu, materialised once (it feeds every legacy report)."""
    catalog = match.product_catalog(legacy_lines(invoice, schedules))
    return store(match.hybrid_match(catalog, menu, threshold))


def legacy_fc_lines(invoice: DataFrame, menu: DataFrame, schedules: DataFrame,
                    matched: DataFrame | None = None) -> DataFrame:
    """Legacy lines with the catalogue match flag ``is_fc`` (false when unmatched)."""
    m = catalog_matches(invoice, menu, schedules) if matched is None else matched
    return joins.attach_catalog_match(legacy_lines(invoice, schedules), m)


def labelled_legacy_lines(invoice: DataFrame, label_map: DataFrame, schedules: DataFrame,
                          strategy: str = "best_rate") -> DataFrame:
    """Legacy lines with manual labels: ``matched``, ``is_fc`` and ``fc_type``."""
    return joins.attach_labels(legacy_lines(invoice, schedules), label_map, strategy)


def sales_history(raw: DataFrame, invoice: DataFrame, workbooks: DataFrame, schedules: DataFrame) -> DataFrame:
    """Receipt lines of CSV exports, of the older line export and of spreadsheet workbooks under one schema.

    ``workbooks`` are the lines read from the workbooks. Lines of the last two lacking a receipt, date, time or product are left
    out. All sources get local time, slot, number and value by the same rules.
    """
    def part(source: str, lines: DataFrame, receipt: str) -> DataFrame:
        types = lines.schema
        return lines.select(
            F.lit(source).alias("source"), F.col(receipt).cast("bigint").alias("receipt_id"),
            F.substring_index(text.trim_all(F.col("data_zakupu")), " ", 1).alias("_date"), F.col("godzina_zakupu").alias("_time"),
            numbers.ean_text(F.col("ean"), types["ean"].dataType).alias("ean_key"), text.name_key(F.col("nazwa_produktu")).alias("name_key"),
            *[numbers.to_decimal(F.col(c), kind, types[c].dataType).alias(name) for c, name, kind in (
                ("qty" if "qty" in types.names else "ilosc", "qty", schemas.QTY), ("cena_jednostkowa_brutto", "unit_price_gross", schemas.PRICE))])
    lines = (part("csv", raw, "receipt_id").unionByName(part("export", clean.drop_incomplete_lines(invoice), "id_paragonu"))
             .unionByName(part("workbook", clean.drop_incomplete_lines(workbooks), "id_paragonu")))
    lines = clean.build_timestamp(lines, clean.schedule_time_zone(schedules, "main"), "_date", "_time", any_valid_time=True)
    lines = clean.with_line_value(clean.assign_slots(lines, clean.slot_ranges(schedules, "main")))
    return lines.select("source", "receipt_id", "ts_local", "slot_id", "ean_key", "name_key", "qty", "unit_price_gross", "line_value_gross")
