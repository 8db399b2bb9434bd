"""Wrong prices: lines whose unit price is far from what their product usually costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import text
from tillroll.operators.order import running_total

USUAL = "decimal(15,5)"


def usual_prices(priced: DataFrame) -> DataFrame:
    """Exact median unit price of every product (``product_norm``); with an even number of lines, the mean of the middle two."""
    counts = priced.groupBy("product_norm", "unit_price_gross").agg(F.count(F.lit(1)).alias("n"))
    upto = running_total(counts, ["product_norm"], F.asc("unit_price_gross"), F.col("n"), "upto")
    lines = counts.groupBy("product_norm").agg(F.sum("n").alias("lines"))
    price = F.col("unit_price_gross")
    middle = upto.join(lines, "product_norm").groupBy("product_norm").agg(
        F.min(F.when(F.col("upto") * 2 >= F.col("lines"), price)).alias("low"), F.min(F.when(F.col("upto") * 2 > F.col("lines"), price)).alias("high"))
    return middle.select("product_norm", ((F.col("low") + F.col("high")) / 2).cast(USUAL).alias("usual_price"))


def price_errors(lines: DataFrame, factor: int = 10) -> DataFrame:
    """Lines whose price is ``factor`` times the usual price or more, or that part of it or less, and what they add to sales.

    Lines without a price or a product, and products that usually cost nothing, are left out. The usual price is a median, so a
    few wrong lines don't move it.
    """
    product = text.normalize_text(F.col("product_line"))
    priced = lines.withColumn("product_norm", product).where((F.col("product_norm") != "") & F.col("unit_price_gross").isNotNull())
    price, usual = F.col("unit_price_gross"), F.col("usual_price")
    wrong = priced.join(usual_prices(priced).where("usual_price > 0"), "product_norm").where((price >= usual * factor) | (price * factor <= usual))
    return wrong.select("source_file", "receipt_id", "product_norm", "qty", "unit_price_gross", "usual_price",
                        (F.col("qty") * (price - usual)).cast("decimal(29,8)").alias("excess_value"))
