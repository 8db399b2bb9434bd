"""CSV records that span lines, read by as many tasks as the file has blocks.

Whether a line break lies inside quotes depends on all that stands before it. Each block of a file is therefore first read as
a step from both possible states at its start; following the steps of a file's blocks tells the true state at the start of each.
With that, every task puts the records of its own block together, and only those that cross into another block are joined.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: From after an opening quote to after the closing one; doubled quotes belong to the value.
CLOSED = re.compile(rb'[^"]*+(?:""[^"]*+)*+"')

END, START, WHOLE = 0, 1, 2      # what a task found: the rest of an earlier record, the start of one that goes on, a whole one


def ends_inside(line: bytes, inside: bool) -> bool:
    """Whether a quoted value is open at the end of a line; ``inside`` if one was open at its start."""
    at = -1
    while True:
        if inside or line[at + 1:at + 2] == b'"':
            closed = CLOSED.match(line, at + 1 if inside else at + 2)
            if not closed:
                return True
            inside, at = False, closed.end() - 1
        at = line.find(b",", at + 1)
        if at < 0:
            return False


def _block_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(path, block, outside, inside): whether a value is open after the block if none, or if one, was open before it."""
    steps: dict[tuple[str, int], tuple[bool, bool]] = {}
    for batch in batches:
        for path, block, line in zip(*(c.to_pylist() for c in batch.columns)):
            outside, inside = steps.get((path, block), (False, True))
            steps[path, block] = (outside, inside) if line is None else (ends_inside(line, outside), ends_inside(line, inside))
    keys, states = list(steps), list(steps.values())
    yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in keys], pa.string()), pa.array([b for _, b in keys], pa.int64()),
                                      pa.array([o for o, _ in states], pa.bool_()), pa.array([i for _, i in states], pa.bool_())],
                                     ["path", "block", "outside", "inside"])


def _follow(steps: pd.DataFrame) -> pd.DataFrame:
    """The state at the start of each block of one file."""
    steps, states, inside = steps.sort_values("block"), [], False
    for step in steps.itertuples():
        states.append(inside)
        inside = step.inside if inside else step.outside
    return pd.DataFrame({"path": steps["path"], "block": steps["block"], "open": states})


def csv_records(spark: SparkSession, paths: list[str], encoding: str) -> DataFrame:
    """(path, first, record): all records of CSV files as text, and whether each is the first of its file.

    Fields are separated by commas, quoted by ``"`` and quotes in them doubled; a quote inside an unquoted field is a plain
    character. Records end with a line feed, and a carriage return before it is dropped. ``encoding`` must extend ASCII.
    One row for each block of a file, far below a millionth of the data, is sent to all tasks.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("line"))
    quoted = lines.withColumn("line", F.when(F.contains("line", F.lit(b'"')), F.col("line")))
    starts = (quoted.mapInArrow(_block_steps, "path string, block long, outside boolean, inside boolean")
              .groupBy("path").applyInPandas(_follow, "path string, block long, open boolean"))

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, inside, kind, first, parts = None, False, WHOLE, False, []
        for batch in batches:
            found = []

            def close(kind: int) -> None:
                text = b"\n".join(parts)
                found.append((*place, kind, first, text.decode(encoding, "replace")))
            for path, block, line, opened in zip(*(c.to_pylist() for c in batch.columns)):
                if (path, block) != place:
                    if parts:
                        close(START if kind == WHOLE else END)
                    place, inside, kind, first, parts = (path, block), opened, END if opened else WHOLE, block == 0, []
                parts.append(line)
                inside = ends_inside(line, inside)
                if not inside:
                    close(kind)
                    kind, first, parts = WHOLE, False, []
            yield _records(found)
        if parts:
            yield _records([(*place, START if kind == WHOLE else END, first, b"\n".join(parts).decode(encoding, "replace"))])
    found = lines.join(F.broadcast(starts), ["path", "block"]).select("path", "block", "line", "open").mapInArrow(
        put_together, "path string, block long, kind int, first boolean, record string")
    in_order = Window.partitionBy("path").orderBy("block", "kind")
    parts = found.where(F.col("kind") != WHOLE).withColumn("number", F.count_if(F.col("kind") == START).over(in_order))
    joined = parts.groupBy("path", "number").agg(F.bool_or("first").alias("first"), F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("block", "kind", "record"))), lambda p: p["record"]), "\n").alias("record"))
    records = found.where(F.col("kind") == WHOLE).select("path", "first", "record").unionByName(joined.drop("number"))
    return records.withColumn("record", F.regexp_replace("record", r"\r\z", "")).where("record <> ''")


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [("path", pa.string()), ("block", pa.int64()), ("kind", pa.int32()), ("first", pa.bool_()), ("record", pa.string())]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(kinds)], [name for name, _ in kinds])
