"""Distribution summaries: equal-width histograms and box-plot statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.audit import one_row
from tillroll.operators.order import quantiles
from tillroll.session import store


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max, the last bin closed on the right.

    Constant input widens the range by 0.5 each way. Bin edges are lo + i*(hi-lo)/bins and a value
    is placed by comparing with those edges, so values on an edge land in the bin it opens.
    """
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    mm = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo0, hi0 = mm.select("lo").scalar(), mm.select("hi").scalar()
    lo = F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0)
    hi = F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0)
    step = (hi - lo) / F.lit(float(bins))

    def edge(i):
        return F.when(i >= bins, hi).otherwise(lo + i * step)

    v = F.col("v")
    idx = F.least(F.floor((v - lo) / step).cast("int"), F.lit(bins - 1))
    idx = F.when(v < edge(idx), idx - 1).when((v >= edge(idx + 1)) & (idx != bins - 1), idx + 1).otherwise(idx)
    counts = vals.select(idx.alias("i")).groupBy("i").agg(F.count(F.lit(1)).alias("count"))
    n = vals.agg(F.count(F.lit(1))).scalar()
    grid = spark.range(bins).select(F.col("id").cast("int").alias("i")).where(n > 0)
    return (grid.join(counts, "i", "left")
            .select((F.col("i") + 1).alias("bin"), edge(F.col("i")).alias("lower"),
                    edge(F.col("i") + 1).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def box_stats(df: DataFrame, col: str) -> DataFrame:
    """Quartiles (linear interpolation), whiskers at the furthest points within 1.5 IQR, outliers."""
    spark = df.sparkSession
    vals = store(df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull()))
    q1, med, q3 = (F.lit(q).cast("double") for q in quantiles(vals, "v", [0.25, 0.5, 0.75]))
    iqr = q3 - q1
    low_fence, high_fence = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    whiskers = vals.agg(F.min(F.when(F.col("v") >= low_fence, F.col("v"))).alias("wl"),
                        F.max(F.when(F.col("v") <= high_fence, F.col("v"))).alias("wh"),
                        F.count(F.lit(1)).alias("n"))
    wl, wh = whiskers.select("wl").scalar(), whiskers.select("wh").scalar()
    outliers = vals.agg(F.count_if((F.col("v") < wl) | (F.col("v") > wh))).scalar()
    return one_row(spark, n=whiskers.select("n").scalar(), q1=q1, median=med, q3=q3,
                   whisker_low=wl, whisker_high=wh, outliers=outliers)
