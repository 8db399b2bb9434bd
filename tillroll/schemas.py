"""Declared schemas of the landed tables and column checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

RAW_RECEIPT_LINES = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("numer_paragonu", T.StringType()),
    T.StructField("data_zakupu", T.StringType()),
    T.StructField("godzina_zakupu", T.StringType()),
    T.StructField("linia_produktowa", T.StringType()),
    T.StructField("ean", T.StringType()),
    T.StructField("nazwa_produktu", T.StringType()),
    T.StructField("qty", T.StringType()),
    T.StructField("cena_jednostkowa_brutto", T.StringType()),
    T.StructField("stawka_vat", T.StringType()),
    T.StructField("cena_jednostkowa_netto", T.StringType()),
    T.StructField("rabat", T.StringType()),
    T.StructField("kasjer", T.StringType()),
    T.StructField("metoda_platnosci", T.StringType()),
    T.StructField("siec_sklepow", T.StringType()),
    T.StructField("sklep_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# Raw columns every receipt export must carry.
RAW_REQUIRED = ["receipt_id", "data_zakupu", "godzina_zakupu", "linia_produktowa", "nazwa_produktu",
                "qty", "cena_jednostkowa_brutto"]

MENU = T.StructType([
    T.StructField("menu_category", T.StringType(), False),
    T.StructField("menu_item", T.StringType(), False),
    T.StructField("fc_type", T.StringType(), False),
    T.StructField("menu_ord", T.IntegerType(), False),
])

PRODUCT_MAPPING = ("product_raw string, product_norm string, product_line string, best_match_item string, match_category string, "
                   "score int, is_food_corner_auto boolean")

QTY = T.DecimalType(12, 3)
PRICE = T.DecimalType(14, 4)
LINE_VALUE = T.DecimalType(27, 7)

CLEAN_LINE_COLUMNS = [
    "basket_id", "receipt_id", "ts", "ts_local", "date", "purchase_date", "purchase_time",
    "slot_id", "slot_label", "product_line", "product_name", "qty", "unit_price_gross",
    "line_value_gross", "is_food_corner_auto", "match_category", "best_match_item", "score",
]

CLEAN_LINES = T.StructType([
    T.StructField("basket_id", T.LongType()),
    T.StructField("receipt_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("ts_local", T.TimestampNTZType()),
    T.StructField("date", T.DateType()),
    T.StructField("purchase_date", T.StringType()),
    T.StructField("purchase_time", T.StringType()),
    T.StructField("slot_id", T.IntegerType()),
    T.StructField("slot_label", T.StringType()),
    T.StructField("product_line", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("qty", QTY),
    T.StructField("unit_price_gross", PRICE),
    T.StructField("line_value_gross", LINE_VALUE),
    T.StructField("is_food_corner_auto", T.BooleanType()),
    T.StructField("match_category", T.StringType()),
    T.StructField("best_match_item", T.StringType()),
    T.StructField("score", T.IntegerType()),
])


def require_columns(df: DataFrame, required, what: str = "table", normalise: bool = False) -> None:
    """Raise before any job runs when a required column is missing."""
    names = [c.strip().lower() for c in df.columns] if normalise else list(df.columns)
    missing = [c for c in required if c not in names]
    if missing:
        raise ValueError(f"{what} is missing required columns: {missing}")
