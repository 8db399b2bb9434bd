"""Ranks and quantiles by range against Spark's own functions, which see a whole group in one task."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators import audit, stats


@pytest.fixture(scope="module", autouse=True)
def small_parts(spark):
    """Keep Spark from joining small parts, so that ranges end within groups and ties of a few rows."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def values(spark):
    """A large group with many ties, a small one, and nulls."""
    mixed = (F.col("id") * 7919) % 10_007
    return spark.range(30_000, numPartitions=6).select("id", F.when(F.col("id") % 50 == 0, "small").when(F.col("id") % 51 != 0, "large").alias("slot"),
                                                       F.when(F.col("id") % 97 != 0, mixed / 4).cast("decimal(10,2)").alias("v"))


def test_outliers_and_boxes_of_distinct_values(spark):
    lines = spark.range(5000).select(F.col("id").alias("receipt_id"), F.lit("x").alias("product_line"), F.col("id").cast("decimal(12,3)").alias("qty"),
                                     (5000 - F.col("id")).cast("decimal(14,4)").alias("unit_price_gross"))
    found = audit.quantile_outliers(lines).collect()
    assert len(found) == 10 and found[0].total == 10 and found[0].qty_threshold == pytest.approx(4994.001)
    assert {r.receipt_id for r in found} == {*range(5), *range(4995, 5000)}
    none = audit.quantile_outliers(lines.limit(0))
    assert none.count() == 0 and stats.box_stats(lines.limit(0), "qty").first().n == 0
