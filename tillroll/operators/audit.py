"""Data-quality reports over raw and clean lines. Each is one or two aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import presets
from tillroll.functions.text import row_identity
from tillroll.operators.labels import normalize_labels
from tillroll.operators.order import quantiles


def one_row(spark: SparkSession, **cols: Column) -> DataFrame:
    """A one-row report whose values are scalar subqueries (each runs once, no join)."""
    return spark.range(1).select(*[c.alias(name) for name, c in cols.items()])


def _positional(df: DataFrame) -> DataFrame:
    """Same data with unique positional names, so repeated headers can be profiled."""
    return df.toDF(*[f"_c{i}" for i in range(len(df.columns))])


def profile_table(df: DataFrame, required: Sequence[str] | None = None) -> DataFrame:
    """One row per column: position, type, null count, table rows and columns, required and repeated.

    A required column absent from the table gives an extra row with null position, type and nulls.
    """
    req = presets.REQUIRED_LINE_COLUMNS if required is None else list(required)
    names = list(df.columns)
    pos = _positional(df)
    stats = pos.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(pos.columns)])
    entries = []
    for i, (name, field) in enumerate(zip(names, df.schema.fields)):
        entries.append(F.struct(F.lit(name).alias("column"), F.lit(i + 1).alias("position"),
                                F.lit(field.dataType.simpleString()).alias("spark_type"),
                                F.col(f"n{i}").cast("bigint").alias("nulls")))
    for name in req:
        if name not in names:
            entries.append(F.struct(F.lit(name).alias("column"), F.lit(None).cast("int").alias("position"),
                                    F.lit(None).cast("string").alias("spark_type"),
                                    F.lit(None).cast("bigint").alias("nulls")))
    counts = {n: names.count(n) for n in names}
    repeated = [n for n, k in counts.items() if k > 1]
    return (stats.select(F.col("_rows"), F.explode(F.array(*entries)).alias("e"))
            .select("e.column", "e.position", "e.spark_type", "e.nulls",
                    F.col("_rows").alias("rows"), F.lit(len(names)).alias("columns"),
                    F.col("e.column").isin(req).alias("required"),
                    F.col("e.column").isin(repeated).alias("repeated")))


def repeats(df: DataFrame) -> DataFrame:
    """Number of rows that equal an earlier one, nulls included.

    Only digests of rows are shuffled, however many rows are repeated. They have 128 bits of a SHA-256, so that different rows
    don't share one.
    """
    digests = df.select(F.unhex(F.substring(row_identity(df.columns), 1, 32)).alias("_digest"))
    return digests.groupBy("_digest").agg(F.count(F.lit(1)).alias("n")).agg(F.sum(F.col("n") - 1))


def duplicate_report(df: DataFrame, receipt: str = "receipt_id",
                     item_cols: Sequence[str] = ("receipt_id", "nazwa_produktu", "cena_jednostkowa_brutto", "qty")) -> DataFrame:
    """Rows, distinct receipts, exact duplicate lines, and repeated items within a receipt.

    Copies after the first are counted; nulls compare equal.
    """
    spark = df.sparkSession
    exact = repeats(_positional(df)).scalar()
    items = repeats(_positional(df.select(*item_cols))).scalar()
    base = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(receipt).alias("u"))
    return one_row(spark,
                   rows=base.select("rows").scalar(),
                   unique_receipt_ids=base.select("u").scalar(),
                   exact_duplicate_lines=F.coalesce(exact, F.lit(0)).cast("bigint"),
                   dup_within_receipt=F.coalesce(items, F.lit(0)).cast("bigint"))


def null_fractions(df: DataFrame) -> DataFrame:
    """Share of nulls in every column, most missing first (empty strings are not null)."""
    names = list(df.columns)
    pos = _positional(df)
    agg = pos.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in pos.columns])
    entries = [F.struct(F.lit(n).alias("column"), F.col(f"_c{i}").alias("na_fraction")) for i, n in enumerate(names)]
    return (agg.select(F.explode(F.array(*entries)).alias("e")).select("e.column", "e.na_fraction")
            .orderBy(F.desc("na_fraction"), F.asc("column")))


def suspicious_lines(lines: DataFrame, sample: int = 3) -> DataFrame:
    """Lines with non-positive quantity or price: total count and the first few, reported not removed."""
    bad = lines.where((F.col("qty") <= 0) | (F.col("unit_price_gross") <= 0))
    total = bad.agg(F.count(F.lit(1))).scalar()
    cols = ["receipt_id", "product_line", "qty", "unit_price_gross"]
    return (bad.select(*cols).orderBy(*[F.asc_nulls_first(c) for c in cols]).limit(sample)
            .select(total.alias("total"), *cols))


def timestamp_coverage(lines: DataFrame) -> DataFrame:
    """Share of lines with a timestamp, and the earliest and latest instants."""
    return lines.agg(F.avg(F.col("ts").isNotNull().cast("double")).alias("ts_coverage"),
                     F.min("ts").alias("ts_min"), F.max("ts").alias("ts_max"))


def top_values(df: DataFrame, cols: Sequence[tuple[str, str]], k: int = 25) -> DataFrame:
    """Most frequent values per column, null counted as a value; ties by value, null first.

    ``cols`` pairs a source column with the name reported for it.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(label).alias("column"), F.col(src).cast("string").alias("value"))
        for src, label in cols])).alias("e")).select("e.column", "e.value")
    counts = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy("column").orderBy(F.desc("lines"), F.asc_nulls_first("value"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("column", "value", "lines", F.col("rank").cast("int")))


def value_by_product_line(lines: DataFrame, k: int = 20) -> DataFrame:
    """Product lines with the highest summed line value (nulls count 0)."""
    return (lines.where(F.col("product_line").isNotNull()).groupBy("product_line")
            .agg(F.coalesce(F.sum("line_value_gross"), F.lit(0)).cast("decimal(38,7)").alias("value"))
            .orderBy(F.desc("value"), F.asc("product_line")).limit(k))


def daily_totals(lines: DataFrame) -> DataFrame:
    """Lines and summed value per local date; lines without a timestamp are left out."""
    return (lines.where(F.col("ts_local").isNotNull())
            .groupBy(F.col("ts_local").cast("date").alias("date"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("line_value_gross"), F.lit(0)).cast("decimal(38,7)").alias("value")))


def outlier_report(lines: DataFrame, qty_threshold: Column, price_threshold: Column, sample: int = 10) -> DataFrame:
    """Lines above either threshold: total count and a sample by price, quantity, receipt."""
    out = lines.where((F.col("qty") > qty_threshold) | (F.col("unit_price_gross") > price_threshold))
    total = out.agg(F.count(F.lit(1))).scalar()
    return (out.select("receipt_id", "product_line", "qty", "unit_price_gross")
            .orderBy(F.desc_nulls_last("unit_price_gross"), F.desc_nulls_last("qty"), F.asc_nulls_first("receipt_id"),
                     F.asc_nulls_first("product_line"))
            .limit(sample)
            .select(total.alias("total"), qty_threshold.alias("qty_threshold"),
                    price_threshold.alias("price_threshold"), "receipt_id", "product_line", "qty", "unit_price_gross"))


def quantile_outliers(lines: DataFrame, q: float = 0.999, sample: int = 10) -> DataFrame:
    """Outliers above exact linearly interpolated quantiles of quantity and price."""
    thresholds = [F.lit(quantiles(lines, col, [q])[0]).cast("double") for col in ("qty", "unit_price_gross")]
    return outlier_report(lines, *thresholds, sample)


def approx_quantile_outliers(lines: DataFrame, q: float = 0.999, sample: int = 10,
                             accuracy: int = 100_000) -> DataFrame:
    """Outliers above approximate quantiles (rank error at most n/accuracy), in bounded memory."""
    qp = lines.agg(F.percentile_approx(F.col("qty").cast("double"), q, accuracy)).scalar()
    pp = lines.agg(F.percentile_approx(F.col("unit_price_gross").cast("double"), q, accuracy)).scalar()
    return outlier_report(lines, qp.cast("double"), pp.cast("double"), sample)


def mapping_coverage(attached: DataFrame, threshold: int = presets.FC_MATCH_THRESHOLD,
                     flag: str = "is_food_corner_auto") -> DataFrame:
    """Share of lines with any mapping and share flagged FC, over all lines, with complements."""
    n = F.count(F.lit(1))
    cov = F.try_divide(F.count_if(F.col(flag).isNotNull()).cast("double"), n)
    fc = F.try_divide(F.count_if(F.col(flag)).cast("double"), n)
    return (attached.agg(cov.alias("line_coverage"), fc.alias("fc_rate"))
            .select("line_coverage", "fc_rate", (1 - F.col("line_coverage")).alias("uncovered"),
                    (1 - F.col("fc_rate")).alias("non_fc_rate"), F.lit(threshold).alias("threshold")))


def unmapped_examples(attached: DataFrame, k: int = 50, line_col: str = "linia_produktowa",
                      name_col: str = "nazwa_produktu", flag: str = "is_food_corner_auto") -> DataFrame:
    """Distinct (product line, name) pairs left without a mapping, first k by both, nulls first."""
    return (attached.where(F.col(flag).isNull())
            .select(F.col(line_col).alias("product_line"), F.col(name_col).alias("product_name")).distinct()
            .orderBy(F.asc_nulls_first("product_line"), F.asc_nulls_first("product_name")).limit(k))


def ingest_manifest(raw: DataFrame, col: str = "source_file") -> DataFrame:
    """Rows loaded per landed source file, exact repeats included."""
    return raw.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))


def late_rows_report(lines: DataFrame) -> DataFrame:
    """Lines per (landed file, purchase month), flagging months earlier than the file's month."""
    month = F.date_format(F.col("ts_local").cast("date"), "yyyy-MM")
    file_month = F.regexp_extract(F.col("source_file"), r"(\d{4})_(\d{2})\.csv$", 0)
    file_month = F.when(file_month != "", F.concat(F.substring(file_month, 1, 4), F.lit("-"),
                                                   F.substring(file_month, 6, 2)))
    grouped = (lines.select("source_file", F.when(F.col("ts_local").isNotNull(), month).alias("purchase_month"),
                            file_month.alias("_fm"))
               .groupBy("source_file", "purchase_month", "_fm").agg(F.count(F.lit(1)).alias("lines")))
    return grouped.select("source_file", "purchase_month", "lines",
                          (F.col("purchase_month") < F.col("_fm")).alias("late"))


def match_summary(matched: DataFrame, min_score: float = 0.7, k: int = 10) -> DataFrame:
    """Catalogue rows per match flag, plus the k best matches scoring at least ``min_score``."""
    counts = (matched.groupBy("is_food_corner_auto").agg(F.count(F.lit(1)).alias("entries"))
              .select(F.lit("count").alias("kind"), "is_food_corner_auto", "entries",
                      *[F.lit(None).cast(t).alias(c) for c, t in
                        (("ean", "string"), ("product", "string"), ("match_item", "string"), ("score", "double"))]))
    top = (matched.where(F.col("score") >= min_score)
           .orderBy(F.desc("score"), F.desc("lines_count"), F.asc("ean"), F.asc("product")).limit(k)
           .select(F.lit("top").alias("kind"), "is_food_corner_auto", F.lit(None).cast("bigint").alias("entries"),
                   "ean", "product", "match_item", "score"))
    return counts.unionByName(top)


def label_diagnostics(labelled: DataFrame, label_map: DataFrame) -> DataFrame:
    """Size of the manual label map, and what its labels reach among lines that ``attach_labels`` has labelled."""
    lm = normalize_labels(label_map)
    agg = labelled.agg(
        F.try_divide(F.count_if("matched").cast("double"), F.count(F.lit(1)).cast("double")).alias("match_rate"),
        F.count_if("is_fc").alias("fc_lines"),
        F.count_distinct(F.when(F.col("is_fc"), F.col("name_key"))).alias("fc_products"),
        F.min("ts").alias("ts_min"), F.max("ts").alias("ts_max"),
        F.count_distinct("id_paragonu").alias("receipts"))
    return agg.select(lm.agg(F.count(F.lit(1))).scalar().alias("map_rows"),
                      lm.agg(F.count_if(F.col("label") == "yes")).scalar().alias("map_yes"), "*")
