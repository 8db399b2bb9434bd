"""Dimension joins and basket semi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import presets
from tillroll.functions import numbers, text
from tillroll.operators.clean import exclude_non_products
from tillroll.operators.labels import normalize_labels

MAPPING_COLUMNS = ["is_food_corner_auto", "match_category", "best_match_item", "score"]


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str, cols: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order_col`` (keys with a null part dropped)."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    picked = F.min_by(F.struct(*cols), F.col(order_col)).alias("_first")
    return df.where(cond).groupBy(*keys).agg(picked).select(*keys, "_first.*")


def attach_mapping(lines: DataFrame, mapping: DataFrame, key_col: str = "product_line",
                   null_empty_keys: bool = False) -> DataFrame:
    """Attach flag, category, item and score to every line by normalised product line.

    When several mapping rows share a normalised key, the one with the smallest raw key is used.
    The row count is unchanged. With ``null_empty_keys`` a key that folds to the empty string
    gets no mapping. Texts that the mapping knows are normalised once each rather than on every line.
    """
    dim = first_per_key(mapping, ["product_norm"], "product_raw", MAPPING_COLUMNS)
    known = mapping.select(F.col("product_raw").alias("_raw")).where(F.col("_raw").isNotNull()).distinct()
    known = known.select("_raw", text.normalize_text(F.col("_raw")).alias("_known"))
    key = F.coalesce(F.col("_known"), text.normalize_text(F.col(key_col)))
    if null_empty_keys:
        key = F.nullif(key, F.lit(""))
    keyed = lines.join(known, F.col(key_col) == F.col("_raw"), "left").withColumn("product_norm", key).drop("_raw", "_known")
    return keyed.join(dim, "product_norm", "left")


def attach_catalog_match(legacy_lines: DataFrame, matched: DataFrame) -> DataFrame:
    """Attach the legacy catalogue match by (EAN, product); unmatched lines get false."""
    dim = matched.select("ean", "product", F.col("is_food_corner_auto").alias("_auto"),
                         "match_item", "score")
    out = legacy_lines.join(dim, ["ean", "product"], "left")
    return out.withColumn("is_fc", F.coalesce(F.col("_auto"), F.lit(False))).drop("_auto")


def prepare_label_map(label_map: DataFrame) -> DataFrame:
    """Manual label map with EAN key, name key and normalised yes/no label and type."""
    m = label_map.toDF(*[c.strip().lower() for c in label_map.columns])
    required = ["ean", "product", "is_food_corner", "type_food_or_bev_or_other"]
    missing = [c for c in required if c not in m.columns]
    if missing:
        raise ValueError(f"label map is missing required columns: {missing}")
    m = normalize_labels(m)
    return m.select(
        "map_ord",
        numbers.ean_text(F.col("ean"), m.schema["ean"].dataType).alias("ean_key"),
        text.name_key(F.col("product")).alias("name_key"),
        "label", "is_fc", "fc_type")


def attach_labels(lines: DataFrame, label_map: DataFrame, strategy: str = "best_rate",
                  ean_col: str = "ean_key", name_col: str = "name_key") -> DataFrame:
    """Attach manual labels by (EAN key, name key) and by EAN key alone.

    ``best_rate``: if the EAN-only join matches more lines, every line takes its label; otherwise
    the two-key label is used, filled from the EAN-only one where missing. ``cascade``: always the
    two-key label, filled from the EAN-only one.
    """
    prepared = prepare_label_map(label_map)
    cols = ["label", "fc_type"]
    by_both = first_per_key(prepared, ["ean_key", "name_key"], "map_ord", cols)
    by_ean = first_per_key(prepared, ["ean_key"], "map_ord", cols)
    a = by_both.select(F.col("ean_key").alias(ean_col), F.col("name_key").alias(name_col),
                       F.struct(F.lit(True).alias("hit"), *cols).alias("_a"))
    b = by_ean.select(F.col("ean_key").alias(ean_col), F.struct(F.lit(True).alias("hit"), *cols).alias("_b"))
    joined = lines.join(a, [ean_col, name_col], "left").join(b, [ean_col], "left")
    if strategy == "best_rate":
        # counted over distinct keys, so that the lines themselves are joined only once
        keys = lines.groupBy(ean_col, name_col).agg(F.count(F.lit(1)).alias("n"))
        hits = keys.join(a, [ean_col, name_col], "left").join(b, [ean_col], "left").agg(
            F.sum(F.when(F.col("_a").isNotNull(), F.col("n")).otherwise(0)).alias("a"),
            F.sum(F.when(F.col("_b").isNotNull(), F.col("n")).otherwise(0)).alias("b"))
        use_b = F.coalesce(hits.select(F.col("b") > F.col("a")).scalar(), F.lit(False))
        chosen = F.when(use_b, F.col("_b")).otherwise(F.coalesce(F.col("_a"), F.col("_b")))
    elif strategy == "cascade":
        chosen = F.coalesce(F.col("_a"), F.col("_b"))
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    return (joined.withColumn("_l", chosen).drop("_a", "_b")
            .withColumns({"matched": F.col("_l").isNotNull(),
                          "is_fc": F.coalesce(F.col("_l.label") == "yes", F.lit(False)),
                          "fc_type": F.col("_l.fc_type")}).drop("_l"))


def override_flags(lines: DataFrame, label_map: DataFrame, ean_type: T.DataType,
                   flag: str = "is_food_corner_auto") -> DataFrame:
    """Manual labels over the automatic flag: "yes" and "no" decide, any other label or none leaves the flag.

    """
    label = F.col("manual_label")
    return with_manual_label(lines, label_map, ean_type).select(
        "basket_id", "date", "slot_id", "product_line", "product_name", "ean_key", "qty", "line_value_gross", flag, "manual_label",
        F.when(label == "yes", True).when(label == "no", False).otherwise(F.col(flag)).alias("is_food_corner"))


def with_manual_label(lines: DataFrame, label_map: DataFrame, ean_type: T.DataType) -> DataFrame:
    """``lines`` with ``manual_label``: the first label of a line's barcode and name, or else the first of its barcode."""
    prepared = prepare_label_map(label_map)
    by_both = first_per_key(prepared, ["ean_key", "name_key"], "map_ord", ["label"]).withColumnRenamed("label", "_both")
    by_ean = first_per_key(prepared, ["ean_key"], "map_ord", ["label"]).withColumnRenamed("label", "_ean")
    keyed = lines.withColumns({"ean_key": numbers.ean_text(F.col("ean"), ean_type),
                               "name_key": text.name_key(F.col("product_name"))})
    return (keyed.join(by_both, ["ean_key", "name_key"], "left").join(by_ean, "ean_key", "left")
            .withColumn("manual_label", F.coalesce("_both", "_ean")).drop("_both", "_ean"))


def lines_in_fc_baskets(lines: DataFrame, flag: str = "is_food_corner_auto", basket: str = "basket_id") -> DataFrame:
    """Every line of each basket holding at least one flag-true line. The lines are read once."""
    held = F.bool_or(flag).over(Window.partitionBy(basket))
    return lines.where(F.col(basket).isNotNull()).withColumn("_held", held).where("_held").drop("_held")


def basket_products(lines: DataFrame, col: str = "product_line", flag: str = "is_food_corner_auto",
                    basket: str = "basket_id", words: Sequence[str] | None = None) -> DataFrame:
    """Distinct (side, basket, product) rows on each side of the FC split, packaging dropped."""
    kept = exclude_non_products(lines, col, presets.NON_PRODUCT_WORDS if words is None else words)
    return (kept.where(F.col(flag).isNotNull() & F.col(basket).isNotNull() & F.col(col).isNotNull())
            .select(F.when(F.col(flag), F.lit("fc")).otherwise(F.lit("non_fc")).alias("side"),
                    F.col(basket).alias("basket_id"), F.col(col).alias("product_line"))
            .distinct())
