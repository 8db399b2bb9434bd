"""Interleave sources by target weights with proportionate fair scheduling."""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.numbering import number_rows
from tillroll.llm.text import set_aside
from tillroll.session import fresh_dir, store

PERIOD = 4096        #: slots that one task fills
PART_SLOTS = 256     #: slots whose rows are numbered together
BLOCK_ROWS = 16      #: rows of one source that follow each other
AT_ONCE = 1 << 20    #: numbers of blocks done, one for each source and period, that the driver holds at once
TIE = 1e-5           #: times this close to a whole slot are that slot, whatever the rounding of the division


def tempered_weights(docs: DataFrame, source: str = "source", power: float = 0.5) -> DataFrame:
    """(source, weight): the sources' row counts to a power below 1, which raises the share of small sources."""
    return docs.groupBy(source).agg(F.pow(F.count("*").cast("double"), F.lit(power)).alias("weight"))


def _release(block: Column, share: Column) -> Column:
    return F.floor(block / share + TIE)


def _deadline(block: Column, share: Column) -> Column:
    return F.ceil((block + 1) / share - TIE)


def earliest_deadline_first(shares: Column, done: Column, start: Column, end: Column) -> Column:
    """Which (source, block) runs in each of the slots from ``start`` to before ``end``; sources are places in ``shares``.

    ``shares`` add up to 1 and ``done`` holds the blocks that each source ran before ``start``. Block k of a source with
    share w is released at floor(k / w) and due at ceil((k + 1) / w). Among the released blocks the one with the earliest
    deadline runs; on one channel that meets all deadlines, so no source is ever a block off its share.
    """
    def step(state: Column, now: Column) -> Column:
        def due(share: Column, i: Column) -> Column:
            block = F.get(state["done"], i)
            return F.when(_release(block, share) <= now, F.struct(_deadline(block, share).alias("deadline"), i.alias("source"),
                                                                  block.alias("block")))
        chosen = F.array(F.array_min(F.transform(shares, due)))
        return F.get(F.transform(chosen, lambda c: F.struct(
            F.transform(state["done"], lambda d, i: d + F.when(i == c["source"], 1).otherwise(0)).alias("done"),
            F.array_append(state["pattern"], F.struct(c["source"].alias("source"), c["block"].alias("block"))).alias("pattern"))), F.lit(0))
    state = F.struct(done.alias("done"), F.array().cast("array<struct<source:int,block:bigint>>").alias("pattern"))
    return F.aggregate(F.sequence(start, end - 1), state, step)["pattern"]


def blocks_done(shares: np.ndarray, done: np.ndarray, start: int, end: int) -> np.ndarray:
    """Blocks that each source has run before slot ``end``, by the schedule of ``earliest_deadline_first``.

    Blocks due by ``end`` all run. The slots that they leave free go to the released ones among the sources' next blocks.
    """
    def release(block: np.ndarray, share: np.ndarray) -> np.ndarray:
        return np.floor(block / share + TIE).astype(np.int64)

    def deadline(block: np.ndarray) -> np.ndarray:
        return np.ceil((block + 1) / shares - TIE).astype(np.int64)
    due = np.floor(end * shares).astype(np.int64)
    due += deadline(due) <= end
    due = np.maximum(due - (deadline(due - 1) > end), done)
    n = due - done
    blocks = np.arange(n.sum()) + np.repeat(done - np.cumsum(n) + n, n)
    arrivals = np.bincount(np.maximum(release(blocks, np.repeat(shares, n)) - start, 0), minlength=end - start)
    free = np.maximum.accumulate(np.maximum(-np.cumsum(arrivals - 1), 0))
    released, dues = release(due, shares), deadline(due)
    coming = [i for i in np.argsort(-released, kind="stable").tolist() if released[i] < end]
    ready: list[tuple[int, int]] = []
    for slot in (np.flatnonzero(np.diff(free, prepend=0)) + start).tolist():
        while coming and released[coming[-1]] <= slot:
            i = coming.pop()
            heapq.heappush(ready, (int(dues[i]), i))
        due[heapq.heappop(ready)[1]] += 1
    return due


def _periods(weights: np.ndarray, blocks: np.ndarray, period: int) -> Iterator[dict]:
    """Periods of the schedule, each with what its sources have run before it, until all blocks have a slot.

    The weights hold for as many slots as there are blocks. By then a source has run out; if others have blocks left, they
    are scheduled anew by their weights.
    """
    before, begin = np.zeros(len(weights), np.int64), 0
    while (left := np.flatnonzero(before < blocks)).size:
        shares = weights[left] / weights[left].sum()
        slots, done = int((blocks - before)[left].sum()), np.zeros(len(left), np.int64)
        for start in range(0, slots, period):
            end = min(start + period, slots)
            yield {"begin": begin, "start": start, "end": end, "sources": left, "shares": shares, "done": done, "before": before[left]}
            done = blocks_done(shares, done, start, end)
        before[left] += done
        begin += slots


def _schedule(docs: DataFrame, weights: DataFrame, source: str, block_rows: int, period: int) -> DataFrame:
    """The slot of every block: (_stream, _block, release, deadline, slot)."""
    spark = docs.sparkSession
    sizes = docs.groupBy(_stream(source).alias("_stream")).agg(F.count("*").alias("rows"))
    known = weights.select(_stream(source).alias("_stream"), F.col("weight").cast("double").alias("weight"))
    found = sorted(known.join(sizes, "_stream").collect())
    blocks = np.array([-(-r.rows // block_rows) for r in found], np.int64)
    periods = _periods(np.array([r.weight for r in found]), blocks, max(period, 4 * len(found)))
    kinds = {"begin": pa.int64(), "start": pa.int64(), "end": pa.int64(), "sources": pa.list_(pa.int64()),
             "shares": pa.list_(pa.float64()), "done": pa.list_(pa.int64()), "before": pa.list_(pa.int64())}
    path = fresh_dir(spark, "mix-periods")
    for some in itertools.batched(itertools.chain([None], periods), max(2, AT_ONCE // max(1, len(found)))):
        rows = [p for p in some if p]
        spark.createDataFrame(pa.table({c: pa.array([p[c] for p in rows], kind) for c, kind in kinds.items()})).write.mode("append").parquet(path)
    plan = spark.read.parquet(path)
    names = spark.createDataFrame(pa.table({"_source": pa.array(range(len(found)), pa.int64()),
                                            "_stream": pa.array([r["_stream"] for r in found], pa.string())}))
    runs = plan.select("*", F.posexplode(earliest_deadline_first(F.col("shares"), F.col("done"), F.col("start"), F.col("end"))).alias("_at", "_run"))
    block, share = F.col("_run.block"), F.get("shares", F.col("_run.source"))
    placed = runs.select(
        F.get("sources", F.col("_run.source")).alias("_source"), (F.get("before", F.col("_run.source")) + block).alias("_block"),
        (F.col("begin") + _release(block, share)).alias("_release"), (F.col("begin") + _deadline(block, share)).alias("_deadline"),
        (F.col("begin") + F.col("start") + F.col("_at")).alias("_slot"))
    return store(placed.join(names, "_source").drop("_source"), "mix")


def _stream(source: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def mix_sources(docs: DataFrame, weights: DataFrame, key: list[str], *, source: str = "source", block_rows: int = BLOCK_ROWS,
                period: int = PERIOD, mix: str = "mix") -> DataFrame:
    """``docs`` with a struct column ``mix``: block, release, deadline, slot and row.

    Read in the order of (slot, row), the sources follow each other in blocks of ``block_rows`` rows, and after any number
    of slots each source is less than one block away from its target share. This holds until the first source runs out;
    from then on its slots stay empty and the others keep their proportions. Every row appears once.

    ``weights`` has ``source`` and a positive ``weight`` for each source; null is a source like any other. Rows of a source
    without a weight are left out. ``mix`` replaces a column of that name. An empty table stays empty. ``period`` is the
    number of slots that one task fills; it doesn't change the order.
    """
    schedule = _schedule(docs, weights, source, block_rows, period)
    docs, back = set_aside(docs.drop(mix), "_stream", "_row", "_part", "_before", "_block", "_release", "_deadline", "_slot")
    rows = number_rows(docs.withColumn("_stream", _stream(source)), "_stream", key, "_row")
    return rows.withColumn("_block", F.expr(f"_row div {block_rows}")).join(schedule, ["_stream", "_block"]).withColumn(mix, F.struct(
        F.col("_block").alias("block"), F.col("_release").alias("release"), F.col("_deadline").alias("deadline"),
        F.col("_slot").alias("slot"), F.pmod("_row", F.lit(block_rows)).cast("int").alias("row"),
    )).select(*docs.columns, mix).withColumnsRenamed(back)


def in_mixed_order(mixed: DataFrame, mix: str = "mix") -> DataFrame:
    """Rows dealt to files in the order of the mix, without the column ``mix``."""
    order = [F.col(f"{mix}.slot"), F.col(f"{mix}.row")]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).drop(mix)


def number_in_mixed_order(mixed: DataFrame, group: str, number: str, mix: str = "mix") -> DataFrame:
    """``mixed`` with ``number``: 0, 1, 2 ... within each value of ``group`` in the order of the mix, without the column ``mix``."""
    mixed, back = set_aside(mixed.drop(number), "_slot", "_place", "_part", "_before")
    placed = mixed.withColumns({"_slot": F.col(f"{mix}.slot"), "_place": F.col(f"{mix}.row")})
    numbered = number_rows(placed, group, ["_slot", "_place"], number, part=F.expr(f"_slot div {PART_SLOTS}"))
    return numbered.drop("_slot", "_place", mix).withColumnsRenamed(back)
