"""Basket aggregations: per-receipt rollups, KPIs, day-part profiles and prepared-food mixes.

Every report first reduces lines to baskets with one grouped aggregation (map-side combined), so
the only wide shuffle is on the basket key; what follows works on aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import presets
from tillroll.functions import times
from tillroll.session import store

VALUE = "line_value_gross"
FLAG = "is_food_corner_auto"
MONEY = "decimal(38,7)"
UNITS = "decimal(22,3)"


def _sum0(col: str, dtype: str):
    return F.coalesce(F.sum(col), F.lit(0)).cast(dtype)


def baskets(lines: DataFrame, by_slot: bool = False, basket: str = "basket_id") -> DataFrame:
    """Per basket (or basket and slot): summed value, items, earliest time and any FC line."""
    keys = [basket] + (["slot_id"] if by_slot else [])
    cond = F.col(basket).isNotNull()
    if by_slot:
        cond = cond & F.col("slot_id").isNotNull()
    aggs = [_sum0(VALUE, MONEY).alias("basket_value"), _sum0("qty", UNITS).alias("items"),
            F.min("ts").alias("first_ts"), F.coalesce(F.bool_or(F.col(FLAG)), F.lit(False)).alias("has_fc")]
    if "ts_local" in lines.columns:
        aggs.append(F.min("ts_local").alias("first_ts_local"))
    if by_slot and "slot_label" in lines.columns:
        aggs.append(F.first("slot_label", ignorenulls=True).alias("slot_label"))
    return lines.where(cond).groupBy(*keys).agg(*aggs)


def kpi_overview(lines: DataFrame) -> DataFrame:
    """Baskets, baskets with FC, their share, mean receipt value and the FC share of line value.

    The value share covers every line, including lines without a basket id. One aggregation by
    basket (the null-basket group kept aside) feeds every figure.
    """
    per_basket = (lines.groupBy("basket_id").agg(
        _sum0(VALUE, MONEY).alias("v"),
        F.coalesce(F.sum(F.when(F.col(FLAG), F.col(VALUE))), F.lit(0)).cast(MONEY).alias("fv"),
        F.coalesce(F.bool_or(F.col(FLAG)), F.lit(False)).alias("has_fc")))
    return _kpis(per_basket, [])


def _kpis(per_basket: DataFrame, keys: Sequence[str]) -> DataFrame:
    real = F.col("basket_id").isNotNull()
    agg = per_basket.groupBy(*keys).agg(
        F.count_if(real).alias("baskets_total"),
        F.count_if(real & F.col("has_fc")).alias("baskets_with_fc"),
        F.avg(F.when(real, F.col("v"))).cast("double").alias("avg_receipt_value"),
        F.sum("fv").cast("double").alias("_fv"), F.sum("v").cast("double").alias("_v"))
    return agg.select(
        *keys, "baskets_total", "baskets_with_fc",
        F.try_divide(F.col("baskets_with_fc").cast("double"), F.col("baskets_total").cast("double"))
        .alias("basket_fc_share"),
        "avg_receipt_value",
        F.when(F.col("_v") != 0, F.col("_fv") / F.col("_v")).alias("fc_line_value_share"))


def monthly_kpis(lines: DataFrame) -> DataFrame:
    """Headline KPIs per calendar month of the basket's first local time; no-time baskets left out."""
    per_basket = (lines.where(F.col("basket_id").isNotNull()).groupBy("basket_id").agg(
        _sum0(VALUE, MONEY).alias("v"),
        F.coalesce(F.sum(F.when(F.col(FLAG), F.col(VALUE))), F.lit(0)).cast(MONEY).alias("fv"),
        F.coalesce(F.bool_or(F.col(FLAG)), F.lit(False)).alias("has_fc"),
        F.min("ts_local").alias("first_local")))
    month = F.format_string("%04d-%02d", F.year("first_local"), F.month("first_local"))
    per_basket = per_basket.where(F.col("first_local").isNotNull()).withColumn("month", month)
    return _kpis(per_basket, ["month"])


def slot_kpis(lines: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Per slot, over (receipt, slot) baskets: receipts, mean basket value, mean items."""
    b = baskets(lines, by_slot=True)
    if exclude:
        b = b.where(~F.col("slot_label").isin(list(exclude)))
    return (b.groupBy("slot_id").agg(
        F.first("slot_label", ignorenulls=True).alias("slot_label"),
        F.count(F.lit(1)).alias("receipts"),
        F.avg("basket_value").cast("double").alias("avg_basket_value"),
        F.avg("items").cast("double").alias("avg_items_per_receipt")))


def shop_slot_kpis(lines: DataFrame, shop: str = "sklep_id") -> DataFrame:
    """Per (shop, slot), over (receipt, shop, slot) baskets: receipts, mean basket value, mean items.

    Lines without a shop, receipt or slot are left out. The busy shop is one key among the
    (shop, slot) groups, and every aggregation combines map-side before the shuffle.
    """
    per_basket = (lines.where(F.col(shop).isNotNull() & F.col("basket_id").isNotNull() & F.col("slot_id").isNotNull())
                  .groupBy(shop, "basket_id", "slot_id")
                  .agg(_sum0(VALUE, MONEY).alias("basket_value"), _sum0("qty", UNITS).alias("items")))
    return (per_basket.groupBy(shop, "slot_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.avg("basket_value").cast("double").alias("avg_basket_value"),
        F.avg("items").cast("double").alias("avg_items_per_receipt")))


def fc_basket_share_by_slot(lines: DataFrame) -> DataFrame:
    """Share of each slot's (receipt, slot) baskets that hold an FC line."""
    b = baskets(lines, by_slot=True)
    return b.groupBy("slot_id").agg(F.first("slot_label", ignorenulls=True).alias("slot_label"),
                                    F.count(F.lit(1)).alias("baskets"),
                                    F.avg(F.col("has_fc").cast("double")).alias("fc_basket_share"))


def legacy_slot_kpis(lines: DataFrame, night_label: str = presets.LEGACY_NIGHT_SLOT,
                     receipt: str = "receipt_id") -> DataFrame:
    """Legacy KPIs per (variant, slot): 'all' slots and 'no_night' without the overnight slot."""
    per_slot = (lines.where(F.col("slot").isNotNull() & F.col(receipt).isNotNull())
                .groupBy(receipt, "slot").agg(_sum0(VALUE, MONEY).alias("v"), _sum0("qty", UNITS).alias("q"))
                .groupBy("slot").agg(F.count(F.lit(1)).alias("receipts"),
                                     F.avg("v").cast("double").alias("avg_basket_value"),
                                     F.avg("q").cast("double").alias("avg_items_per_receipt")))
    cols = ["slot", "receipts", "avg_basket_value", "avg_items_per_receipt"]
    return (per_slot.select(F.lit("all").alias("variant"), *cols)
            .unionByName(per_slot.where(F.col("slot") != night_label).select(F.lit("no_night").alias("variant"), *cols)))


def fc_sales_by_slot(lines: DataFrame, receipt: str = "receipt_id") -> DataFrame:
    """FC sales value, units and distinct receipts per legacy slot."""
    return (lines.where(F.col("is_fc") & F.col("slot").isNotNull()).groupBy("slot")
            .agg(_sum0(VALUE, MONEY).alias("sales_value"), _sum0("qty", UNITS).alias("units"),
                 F.count_distinct(receipt).alias("receipts")))


def _share(col: str, total_col: str):
    return F.when(F.col(total_col) != 0, F.col(col).cast("double") / F.col(total_col).cast("double")).otherwise(F.lit(0.0))


def fc_basket_type_mix(lines: DataFrame, receipt: str = "receipt_id") -> DataFrame:
    """Within receipts holding labelled FC: value and share per label type (null is a group)."""
    fc_receipts = lines.where(F.col("is_fc") & F.col(receipt).isNotNull()).select(receipt).distinct()
    per_type = (lines.join(fc_receipts, receipt, "left_semi").groupBy("fc_type")
                .agg(_sum0(VALUE, MONEY).alias("value")))
    total = Window.partitionBy(F.lit(1))  # a handful of type groups
    return (per_type.withColumn("_t", F.sum("value").over(total))
            .select("fc_type", "value", _share("value", "_t").alias("value_share"))
            .orderBy(F.desc("value")))


def fc_basket_mix(lines: DataFrame, receipt: str = "receipt_id") -> DataFrame:
    """Within receipts holding FC: value and units of FC versus other items, with shares."""
    fc_receipts = lines.where(F.col("is_fc") & F.col(receipt).isNotNull()).select(receipt).distinct()
    inside = lines.join(fc_receipts, receipt, "left_semi")
    fc, other = F.col("is_fc"), ~F.col("is_fc")
    agg = inside.agg(
        F.coalesce(F.sum(F.when(fc, F.col(VALUE))), F.lit(0)).cast(MONEY).alias("fv"),
        F.coalesce(F.sum(F.when(other, F.col(VALUE))), F.lit(0)).cast(MONEY).alias("ov"),
        F.coalesce(F.sum(F.when(fc, F.col("qty"))), F.lit(0)).cast(UNITS).alias("fu"),
        F.coalesce(F.sum(F.when(other, F.col("qty"))), F.lit(0)).cast(UNITS).alias("ou"))
    rows = F.array(
        F.struct(F.lit("FC items").alias("group"), F.col("fv").alias("value"), F.col("fu").alias("units")),
        F.struct(F.lit("Non-FC items").alias("group"), F.col("ov").alias("value"), F.col("ou").alias("units")))
    return (agg.select(F.explode(rows).alias("r"), (F.col("fv") + F.col("ov")).alias("_tv"),
                       (F.col("fu") + F.col("ou")).alias("_tu"))
            .select("r.group", "r.value", "r.units", _share("r.value", "_tv").alias("value_share"),
                    _share("r.units", "_tu").alias("units_share")))


def fc_share_per_receipt(lines: DataFrame, receipt: str = "receipt_id") -> DataFrame:
    """Per receipt: basket value, FC value (0 if none), FC share, and whether it holds FC value."""
    per = (lines.where(F.col(receipt).isNotNull()).groupBy(receipt).agg(
        _sum0(VALUE, MONEY).alias("basket_value"),
        F.coalesce(F.sum(F.when(F.col("is_fc"), F.col(VALUE))), F.lit(0)).cast(MONEY).alias("fc_value")))
    return per.select(receipt, "basket_value", "fc_value",
                      F.when(F.col("basket_value") > 0, F.col("fc_value").cast("double") / F.col("basket_value").cast("double"))
                      .otherwise(F.lit(0.0)).alias("fc_share"),
                      (F.col("fc_value") > 0).alias("only_fc"))


def fill_grid(df: DataFrame, row_key: str, col_key: str, value: str, labels: Column, fill=0) -> DataFrame:
    """One row per row key seen and label of the ``labels`` array; pairs without a value get ``fill``."""
    per_row = df.groupBy(row_key).agg(F.map_from_entries(F.collect_list(F.struct(col_key, value))).alias("_values"))
    return (per_row.select(row_key, "_values", F.explode(labels).alias(col_key))
            .select(row_key, col_key, F.coalesce(F.try_element_at("_values", F.col(col_key)), F.lit(fill)).alias(value)))


def fc_weekday_slot_counts(lines: DataFrame) -> DataFrame:
    """FC line counts by weekday and slot label, zero-filled over the weekdays and labels seen."""
    fc = lines.where(F.col(FLAG) & F.col("ts_local").isNotNull() & F.col("slot_label").isNotNull())
    counts = store(fc.groupBy(times.weekday_name(F.col("ts_local").cast("date")).alias("weekday"), "slot_label")
                   .agg(F.count(F.lit(1)).alias("lines")), "weekday-slots")      # small, and used twice
    return fill_grid(counts, "weekday", "slot_label", "lines", counts.agg(F.collect_set("slot_label")).scalar())


def fc_share_by_time_bin(basket_table: DataFrame, minutes: int = 30) -> DataFrame:
    """Share of baskets with FC per weekday and right-closed time bin, as a full grid.

    A basket at minute m of its first local time falls in bin k when m is in (k*w, k*w + w];
    minute 0 has no bin.
    """
    nbins = 24 * 60 // minutes
    local = F.col("first_ts_local")
    m = times.minute_of_day(local)
    placed = (basket_table.where(local.isNotNull() & (m > 0))
              .select(times.weekday_name(local.cast("date")).alias("weekday"),
                      (F.ceil(m / F.lit(minutes)) - 1).cast("int").alias("k"), "has_fc"))
    counts = placed.groupBy("weekday", "k").agg(F.count(F.lit(1)).alias("baskets"),
                                                F.avg(F.col("has_fc").cast("double")).alias("fc_share"))
    spark = basket_table.sparkSession
    days = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    grid = spark.range(7 * nbins).select(
        F.element_at(F.array(*[F.lit(d) for d in days]), (F.col("id") / nbins).cast("int") + 1).alias("weekday"),
        (F.col("id") % nbins).cast("int").alias("k"))
    return (grid.join(counts, ["weekday", "k"], "left")
            .select("weekday", (F.col("k") * (minutes / 60.0) + minutes / 120.0).alias("bin_centre"),
                    F.coalesce(F.col("baskets"), F.lit(0)).cast("bigint").alias("baskets"),
                    F.coalesce(F.col("fc_share"), F.lit(0.0)).alias("fc_share")))


def fc_product_slot_share(lines: DataFrame, k: int = presets.TOP_SLOT_PRODUCTS) -> DataFrame:
    """For the top-k FC products by sales: sales and share of each product's sales per slot."""
    fc = lines.where(F.col("is_fc") & F.col("slot").isNotNull())
    sales = (fc.where(F.col("product").isNotNull()).groupBy("product", "slot")
             .agg(_sum0(VALUE, MONEY).alias("sales")))
    top = (sales.groupBy("product").agg(F.sum("sales").alias("_total"))
           .orderBy(F.desc("_total"), F.asc("product")).limit(k))
    picked = sales.join(F.broadcast(top.select("product")), "product", "left_semi")
    long = fill_grid(picked, "product", "slot", "sales", fc.agg(F.collect_set("slot")).scalar())
    total = Window.partitionBy("product")
    return (long.withColumn("_t", F.sum("sales").over(total))
            .select("product", "slot", F.col("sales").cast(MONEY), _share("sales", "_t").alias("share")))
