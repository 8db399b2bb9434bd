"""Locale-aware number parsing and barcode cleaning as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number after white space is removed and commas become dots.
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_decimal(c: Column, dtype: T.DecimalType) -> Column:
    """Parse '1 234,56'-style text to a decimal: null when it is not a plain number or overflows."""
    text = F.replace(F.regexp_replace(c, r"(?U)\s", ""), F.lit(","), F.lit("."))
    return F.regexp_extract(text, _PLAIN_NUMBER, 0).try_cast(dtype)


def to_decimal(c: Column, dtype: T.DecimalType, source_type: T.DataType) -> Column:
    """Numbers pass through as decimals; text is parsed as a locale number."""
    if isinstance(source_type, T.StringType):
        return parse_decimal(c, dtype)
    return c.try_cast(dtype)


def ean_text(c: Column, source_type: T.DataType) -> Column:
    """Barcode text without white space or a float's '.0' tail; leading zeros kept, empty is null.

    Numeric barcodes are written as plain integer digits (a direct cast would give E notation).
    """
    if isinstance(source_type, T.StringType):
        raw = c
    else:
        raw = c.try_cast(T.DecimalType(20, 0)).try_cast(T.StringType())
    cleaned = F.regexp_replace(F.regexp_replace(raw, r"(?U)\s+", ""), r"\.0$", "")
    return F.when(cleaned != "", cleaned)


def ean_raw_text(c: Column, source_type: T.DataType) -> Column:
    """The barcode as text before cleaning; numbers in plain integer digits."""
    if isinstance(source_type, T.StringType):
        return c
    return c.try_cast(T.DecimalType(20, 0)).try_cast(T.StringType())
