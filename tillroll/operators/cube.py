"""Sales by all combinations of dimensions, with every subtotal."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import store


def sales_cube(lines: DataFrame, dimensions: Sequence[str], basket: str = "basket_id") -> DataFrame:
    """Lines, distinct receipts, units and value for each subset of ``dimensions`` and each combination of its values.

    Dimensions that a row sums over are null in it and named in ``totalled``; null is also a value like any other. Sums are taken
    from one small table with a row for each combination of all dimensions. Only distinct receipts need the receipts themselves,
    and these are counted for one subset at a time, so no task holds them for all subsets at once.
    """
    receipts = store(lines.groupBy(*dimensions, basket).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("units"), F.sum("line_value_gross").alias("value")), "receipts")
    measures = ["lines", "units", "value"]
    summed = F.array_compact(F.array(*[F.when(F.grouping(d) == 1, F.lit(d)) for d in dimensions]))
    sums = receipts.groupBy(*dimensions).agg(*[F.sum(m).alias(m) for m in measures]).cube(*dimensions).agg(
        summed.alias("totalled"), *[F.sum(m).alias(m) for m in measures])

    def counted(kept: Sequence[str]) -> DataFrame:
        distinct = receipts.where(F.col(basket).isNotNull()).select(*kept, basket).distinct()
        totalled = F.array(*[F.lit(d) for d in dimensions if d not in kept]).cast("array<string>")
        return distinct.groupBy(*kept).agg(F.count(F.lit(1)).alias("receipts")).where("receipts > 0").withColumn("totalled", totalled)
    subsets = [kept for n in range(len(dimensions) + 1) for kept in itertools.combinations(dimensions, n)]
    counts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(counted, subsets))
    return sums.unionByName(counts, allowMissingColumns=True).groupBy(*dimensions, "totalled").agg(
        F.sum("lines").alias("lines"), F.coalesce(F.sum("receipts"), F.lit(0)).alias("receipts"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("decimal(22,3)").alias("units"), F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(38,7)").alias("value"))
