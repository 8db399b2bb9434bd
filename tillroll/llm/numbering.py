"""Gapless row numbers within groups of any size, without a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 1024     #: parts that the rows of one group are dealt to by a hash of their key


def number_rows(df: DataFrame, group: str, key: list[str], number: str, parts: int = PARTS, part: Column | None = None) -> DataFrame:
    """``df`` with ``number``: 0, 1, 2 ... within each value of ``group``, in an order fixed by ``key``.

    Rows are numbered within parts of a group; each part starts where the counts of those before it end. ``group``
    must not be null. Rows with equal keys are numbered in any order. Parts are ``parts`` hashes of the key, or the values of
    ``part``; if that never falls as the key rises, the numbers follow the order of the key.
    """
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(*key), F.lit(parts)) if part is None else part)
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy(group, "_part").agg(F.count("*").alias("_rows"))
               .select(group, "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*key))
    return (dealt.join(offsets, [group, "_part"]).withColumn(number, F.col("_before") + inside - 1)
            .drop("_part", "_before"))
