"""Line checks: which raw receipt lines can be used, and what is wrong with the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import numbers, times
from tillroll.functions.text import trim_all


def _blank(c: Column) -> Column:
    return F.coalesce(trim_all(c) == "", F.lit(True))


def failed_checks() -> Column:
    """Names of the fields of a raw receipt line that are missing or can't be read, in a fixed order.

    A line is judged by itself. Zero and negative numbers pass, and so do times in a clock change.
    """
    failed = {
        "receipt_id": F.col("receipt_id").isNull(),
        "purchase_date": times.parse_day_first_date(F.col("data_zakupu")).isNull(),
        "purchase_time": times.clean_time(F.col("godzina_zakupu")).isNull(),
        "product_line": _blank(F.col("linia_produktowa")),
        "product_name": _blank(F.col("nazwa_produktu")),
        "qty": numbers.parse_decimal(F.col("qty"), schemas.QTY).isNull(),
        "unit_price_gross": numbers.parse_decimal(F.col("cena_jednostkowa_brutto"), schemas.PRICE).isNull(),
    }
    return F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in failed.items()]))


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted lines unchanged, quarantined lines with their ``reasons``); every line is in exactly one."""
    judged = raw.withColumn("reasons", failed_checks())
    return judged.where(F.size("reasons") == 0).drop("reasons"), judged.where(F.size("reasons") > 0)
