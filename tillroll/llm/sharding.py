"""Shards along a Hilbert curve: rows that are alike in several metadata columns lie in the same few files."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.numbering import number_rows
from tillroll.llm.text import set_aside
from tillroll.session import materialize

BITS = 4         #: each dimension is quantised to 16 steps
CELL_PARTS = 256


def _text_limits(df: DataFrame, text: str, shares: list[float]) -> list[str]:
    """Whole values of a text column up to which the given shares of its rows lie.

    Distinct values are sorted over all tasks; only one count for each task and the limits come to the driver.
    """
    values = df.where(F.col(text).isNotNull()).groupBy(F.col(text).alias("value")).agg(F.count("*").alias("n"))
    ranged = materialize(values.repartitionByRange("value").withColumn("part", F.spark_partition_id()))
    parts = sorted(ranged.groupBy("part").agg(F.sum("n").alias("n")).collect(), key=lambda r: r.part)
    if not parts:
        return []
    ends = list(itertools.accumulate(r.n for r in parts))
    earlier = F.create_map(*[F.lit(x) for r, end in zip(parts, ends) for x in (r.part, end - r.n)])[F.col("part")]
    upto = ranged.select("value", (earlier + F.sum("n").over(Window.partitionBy("part").orderBy("value"))).alias("upto"))
    return list(upto.agg(*[F.min(F.when(F.col("upto") >= share * ends[-1], F.col("value"))) for share in shares]).first())


def _step(value: Column, limits: list | None, kind: str) -> Column:
    """How many of the limits lie below the value."""
    below = F.filter(F.array(*map(F.lit, sorted(set(limits or [])))).cast(f"array<{kind}>"), lambda limit: limit < value)
    return F.when(value.isNull(), 0).otherwise(F.size(below))


def quantised(df: DataFrame, dimensions: list[str], bits: int = BITS) -> list[Column]:
    """A step from 0 to 2^bits - 1 for each dimension, with about equal numbers of rows in each; null is step 0.

    Texts are compared whole, so values that differ only near their end can have steps of their own.
    """
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    texts = {d: _text_limits(df, d, shares) for d in dimensions if isinstance(df.schema[d].dataType, T.StringType)}
    numbers = [d for d in dimensions if d not in texts]
    limits = dict(zip(numbers, df.agg(F.count("*"), *[F.percentile_approx(F.col(d).cast("double"), shares, 10_000) for d in numbers]).first()[1:]))
    return [_step(F.col(d), texts[d], "string") if d in texts else _step(F.col(d).cast("double"), limits[d], "double") for d in dimensions]


def with_hilbert_index(df: DataFrame, steps: list[str], bits: int, index: str) -> DataFrame:
    """``df`` with ``index``: the place on the Hilbert curve of the point in columns ``steps``, of ``bits`` bits each.

    The axes are turned into the curve's transposed index by undoing its reflections and exchanges from the highest bit
    down, and a Gray code; its bits are then interleaved.
    """
    n = len(steps)
    downward = [1 << b for b in range(bits - 1, 0, -1)]
    moves = F.array(*[F.struct(F.lit(bit).alias("bit"), F.lit(i).alias("axis")) for bit in downward for i in range(n)])

    def undo(x: Column, move: Column) -> Column:
        low, axis = move["bit"] - 1, F.get(x, move["axis"])
        swap = F.get(x, F.lit(0)).bitwiseXOR(axis).bitwiseAND(low)
        flip = axis.bitwiseAND(move["bit"]) != 0
        return F.transform(x, lambda v, i: F.when(flip, F.when(i == 0, v.bitwiseXOR(low)).otherwise(v))
                           .otherwise(F.when((i == 0) | (i == move["axis"]), v.bitwiseXOR(swap)).otherwise(v)))
    turned = df.withColumn("_turned", F.aggregate(moves, F.array(*steps), undo))
    gray = turned.withColumn("_gray", F.transform("_turned", lambda v, i: F.aggregate(
        F.slice("_turned", 1, i + 1), F.lit(0), lambda a, b: a.bitwiseXOR(b))))
    turn = gray.withColumn("_turn", F.aggregate(F.array(*map(F.lit, downward)).cast("array<int>"), F.lit(0), lambda t, bit: F.when(
        F.get("_gray", F.lit(n - 1)).bitwiseAND(bit) != 0, t.bitwiseXOR(bit - 1)).otherwise(t)))
    order = F.array(*[F.struct(F.lit(bit).alias("bit"), F.lit(i).alias("axis")) for bit in [*downward, 1] for i in range(n)])
    return turn.withColumn(index, F.aggregate(order, F.lit(0).cast("long"), lambda h, o: h * 2 + F.when(
        F.get("_gray", o["axis"]).bitwiseXOR(F.col("_turn")).bitwiseAND(o["bit"]) != 0, 1).otherwise(0))
    ).drop("_turned", "_gray", "_turn")


def hilbert_shards(df: DataFrame, dimensions: list[str], key: list[str], shards: int, *, bits: int = BITS,
                   shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``df`` with ``shard`` and ``slot``: runs of the Hilbert curve over ``dimensions`` with equal numbers of rows.

    Counts of two shards differ by one row at most; slots count from 0 without gaps. ``dimensions`` are numeric or text
    columns; each is quantised so that its steps hold about equal numbers of rows. Only the counts of the curve's
    cells, 2^(bits * dimensions) at most, are gathered in one task or sent to all. ``key`` orders rows in a cell.
    Nulls count as the lowest value. Columns named like the new ones are replaced. Keep ``df`` a stored table: it is
    read for the limits, for the counts and for the result. Fewer rows than shards leave the last shards empty.
    """
    steps = [f"_step{i}" for i in range(len(dimensions))]
    df, back = set_aside(df.drop(shard, slot), *steps, "_cell", "_start", "_all", "_row", "_rows", "_part", "_before", "_turned", "_gray", "_turn")
    placed = df.withColumns(dict(zip(steps, quantised(df, dimensions, bits))))
    cells = with_hilbert_index(materialize(placed.groupBy(*steps).agg(F.count("*").alias("_rows"))), steps, bits, "_cell")
    earlier = Window.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = materialize(cells.select(*steps, "_cell", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"),
                                     F.sum("_rows").over(Window.partitionBy()).alias("_all")))
    numbered = number_rows(placed.join(F.broadcast(cells), steps).drop(*steps), "_cell", key, "_row", CELL_PARTS)
    exact = F.expr(f"(_start + _row) * {shards} div _all")
    return numbered.withColumn(shard, exact.cast("int")).withColumn(
        slot, F.expr(f"_start + _row - (`{shard}` * _all + {shards - 1}) div {shards}")).drop("_cell", "_start", "_all", "_row").withColumnsRenamed(back)


def write_shards(sharded: DataFrame, path: str, shard: str = "shard", slot: str = "slot") -> None:
    """Write shards as folders of Parquet files. Each file holds one stretch of the curve, so its statistics are narrow."""
    sharded.repartitionByRange(shard, slot).sortWithinPartitions(shard, slot).write.partitionBy(shard).parquet(path)
