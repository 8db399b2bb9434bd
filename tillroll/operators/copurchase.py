"""Co-purchase analysis over basket item sets.

No operator emits all item pairs of a basket: one side is always reduced first to a bounded set
(top families, anchors), so join output grows linearly with basket size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import presets
from tillroll.operators.classify import assign_family
from tillroll.operators.clean import is_non_product
from tillroll.operators.joins import basket_products, lines_in_fc_baskets
from tillroll.operators.rankings import fc_product_ranking
from tillroll.session import store


def _companions_of_families(lines: DataFrame, k: int) -> tuple[list[str], DataFrame]:
    """The k top FC families in their order, and (family, companion, line_pairs, baskets) of all their companions.

    The lines are read once. Each companion row then learns from its own basket how many lines of every family are in it,
    so no row is joined or repeated for a family.
    """
    products = store(assign_family(basket_products(lines)), "basket-products")
    fc = F.col("side") == "fc"
    top = (products.where(fc).groupBy("family").agg(F.count_distinct("basket_id").alias("baskets"))
           .orderBy(F.desc("baskets"), F.asc("family")).limit(k))
    families = [r.family for r in top.collect()]
    basket = Window.partitionBy("basket_id")
    beside = [F.count_if(fc & (F.col("family") == f)).over(basket).alias(f"n{i}") for i, f in enumerate(families)]
    companions = products.select("side", F.col("product_line").alias("companion"), *beside).where(~fc).groupBy("companion").agg(
        F.array(*[F.struct(F.lit(f).alias("family"), F.sum(f"n{i}").alias("line_pairs"), F.count_if(F.col(f"n{i}") > 0).alias("baskets"))
                  for i, f in enumerate(families)]).cast("array<struct<family:string,line_pairs:bigint,baskets:bigint>>").alias("pairs"))
    return families, companions.select("companion", F.explode("pairs").alias("p")).where("p.baskets > 0").select(
        "p.family", "companion", "p.line_pairs", "p.baskets")


def family_companion_pairs(lines: DataFrame, k: int = presets.TOP_FAMILIES) -> DataFrame:
    """For the top FC families: per non-FC companion line, joined line pairs and distinct baskets.

    A basket with two product lines of one family counts twice in ``line_pairs``.
    """
    return _companions_of_families(lines, k)[1]


def family_companion_matrix(lines: DataFrame, k: int = presets.TOP_FAMILIES,
                            m: int = presets.TOP_COMPANIONS) -> DataFrame:
    """The m strongest companions crossed with the top families, zero-filled, long form."""
    families, pairs = _companions_of_families(lines, k)
    cells = [F.struct(F.lit(i + 1).alias("family_rank"), F.lit(f).alias("family"),
                      F.sum(F.when(F.col("family") == f, F.col("line_pairs")).otherwise(0)).alias("line_pairs")) for i, f in enumerate(families)]
    top = (pairs.groupBy("companion").agg(F.sum("line_pairs").alias("_all"), F.array(*cells).cast(
        "array<struct<family_rank:int,family:string,line_pairs:bigint>>").alias("cells"))
        .orderBy(F.desc("_all"), F.asc("companion")).limit(m))
    return top.select("companion", F.explode("cells").alias("c")).select("c.family_rank", "c.family", "companion", "c.line_pairs")


def top_companions(lines: DataFrame, k: int = presets.TOP_COMPANION_PRODUCTS) -> DataFrame:
    """Non-FC products most bought, by quantity, in baskets with FC, by line and by name.

    The by-line table drops packaging after taking the top k, so it may hold fewer rows.
    """
    others = store(lines_in_fc_baskets(lines).where(~F.col("is_food_corner_auto"))
                   .groupBy("product_line", "product_name").agg(F.sum("qty").alias("qty")), "companions")

    def ranked(col: str, variant: str) -> DataFrame:
        w = Window.orderBy(F.desc("qty"), F.asc("product"))
        top = (others.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("product"))
               .agg(F.coalesce(F.sum("qty"), F.lit(0)).cast("decimal(22,3)").alias("qty"))
               .orderBy(F.desc("qty"), F.asc("product")).limit(k))
        return top.select(F.lit(variant).alias("variant"), F.row_number().over(w).cast("int").alias("rank"),
                          "product", "qty")

    by_line = ranked("product_line", "line").where(~is_non_product(F.col("product")))
    return by_line.unionByName(ranked("product_name", "name"))


def anchors(legacy_lines: DataFrame, n: int = presets.ANCHORS) -> DataFrame:
    """The first n products of the FC product ranking."""
    return fc_product_ranking(legacy_lines).limit(n).select(F.col("product").alias("fc_item"))


def item_sets(legacy_lines: DataFrame, receipt: str = "receipt_id") -> DataFrame:
    return (legacy_lines.where(F.col(receipt).isNotNull() & F.col("product").isNotNull())
            .select(F.col(receipt).alias("receipt"), "product").distinct())


def anchor_copurchases(legacy_lines: DataFrame, n_anchors: int = presets.ANCHORS,
                       k: int = presets.ANCHOR_COMPANIONS, receipt: str = "receipt_id") -> DataFrame:
    """For each anchor, the k other products sharing the most receipts with it."""
    items = item_sets(legacy_lines, receipt)
    top = anchors(legacy_lines, n_anchors)
    held = items.join(F.broadcast(top), items["product"] == top["fc_item"]).select("receipt", "fc_item")
    pairs = (held.join(items, "receipt").where(F.col("product") != F.col("fc_item"))
             .groupBy("fc_item", F.col("product").alias("co_item")).agg(F.count(F.lit(1)).alias("co_count")))
    w = Window.partitionBy("fc_item").orderBy(F.desc("co_count"), F.asc("co_item"))
    return (pairs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
            .select("fc_item", "co_item", "co_count"))


def any_anchor_copurchases(legacy_lines: DataFrame, n_anchors: int = presets.ANCHORS,
                           k: int = presets.TOP_COMPANION_PRODUCTS, receipt: str = "receipt_id") -> DataFrame:
    """Over receipts holding any anchor, the k non-anchor products in the most such receipts."""
    items = item_sets(legacy_lines, receipt)
    top = anchors(legacy_lines, n_anchors)
    with_anchor = (items.join(F.broadcast(top), items["product"] == top["fc_item"], "left_semi")
                   .select("receipt").distinct())
    return (items.join(with_anchor, "receipt", "left_semi")
            .join(F.broadcast(top), items["product"] == top["fc_item"], "left_anti")
            .groupBy("product").agg(F.count(F.lit(1)).alias("receipts"))
            .orderBy(F.desc("receipts"), F.asc("product")).limit(k))
