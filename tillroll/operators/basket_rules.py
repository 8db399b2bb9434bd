"""Association rules: which products share baskets more often than chance would have it."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_rules(baskets: DataFrame, min_share: str | float = "0.005", items: str = "items") -> DataFrame:
    """Rules antecedent -> consequent from every frequent set of two or more items.

    ``baskets`` has one array of distinct items per basket. A set is frequent if at least ``min_share`` of
    the baskets hold all of it. Every item of a frequent set is the consequent of one rule.
    """
    baskets = baskets.select(items).where(F.size(items) > 0)
    n = baskets.count()
    schema = "antecedent array<string>, consequent string, baskets bigint, confidence double, lift double"
    if n == 0:
        return baskets.sparkSession.createDataFrame([], schema)
    least = max(1, math.ceil(Decimal(str(min_share)) * n))  # smallest whole count that reaches the share
    # half a basket below that count, so that rounding of the share can't drop a set
    model = FPGrowth(itemsCol=items, minSupport=(least - 0.5) / n, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets"))
    rules = (sets.where(F.size("items") > 1)
             .select("items", "baskets", F.explode("items").alias("consequent"))
             .select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "baskets"))
    held = sets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("_a"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("baskets").alias("_c"))
    confidence = F.col("baskets") / F.col("_a")
    return (rules.join(held, "antecedent").join(single, "consequent")
            .select("antecedent", "consequent", "baskets", confidence.alias("confidence"),
                    (confidence / (F.col("_c") / F.lit(n))).alias("lift")))
