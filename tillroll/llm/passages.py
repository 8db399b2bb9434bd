"""Repeated passages: texts are cut where their content says so, and equal chunks are kept once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.text import keep_batches_short, set_aside
from tillroll.session import materialize, store

#: One random number for each byte value. The rolling hash doubles and adds, so 16 bits remember 16 bytes.
GEAR = np.random.default_rng(16).integers(0, 1 << 16, 256, np.uint16)
CUT_BELOW = 1 << 12     #: a place is a candidate if its hash is below; one in 16 is
APART = 12              #: bytes without another candidate that a cut needs before it
MIN_REPEAT = 96         #: bytes of the shortest run of repeated chunks that is removed


def cuts(data: bytes) -> np.ndarray:
    """Ends of the chunks of one text. They depend on the 28 bytes before them only, so insertions shift no later cut.

    Chunks have about 35 bytes, never fewer than 12 except at the end, and end between characters.
    """
    if not data:
        return np.empty(0, np.int64)
    codes = np.frombuffer(data, np.uint8)
    rolling = GEAR[codes]
    for width in (1, 2, 4, 8):
        rolling[width:] = rolling[width:] + (rolling[:-width] << np.uint16(width))
    ends = np.flatnonzero((rolling[:-1] < CUT_BELOW) & (codes[1:] & 0xC0 != 0x80)) + 1
    return np.append(ends[np.diff(ends, prepend=-APART) >= APART], len(data))


def text_chunks(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Chunks of every whole text: key and ``_row``, start and end in bytes as one number, and a 64-bit digest."""
    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, digests = [], [], []
            for row, t in enumerate(batch.column(2)):
                data = (t.as_py() or "").encode()
                end = cuts(data)
                start = np.append(0, end)[:-1] if len(end) else end
                rows.append(np.full(len(end), row))
                places.append(start << 32 | end)
                digests += [xxhash.xxh64_intdigest(data[a:b]) for a, b in zip(start.tolist(), end.tolist())]
            rows = pa.array(np.concatenate(rows), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(np.concatenate(places), pa.int64()),
                                              pa.array(np.array(digests, np.uint64).view(np.int64))], ["key", "row", "place", "digest"])
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "_row", text).mapInArrow(chunk, f"key {kind}, row long, place long, digest long")


def repeated_spans(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Repeated chunks of each document, in their order: (key, _row, places)."""
    chunks = text_chunks(docs, key, text)      # cut twice: storing all chunks takes more disk than it saves time
    place = F.struct("key", "row", "place")
    firsts = materialize(chunks.groupBy("digest").agg(F.count("*").alias("n"), F.min(place).alias("first"))
                         .where("n > 1").select("digest", "first"))
    repeats = chunks.join(firsts, "digest").where(~place.eqNullSafe(F.col("first")))
    return repeats.groupBy("key", "row").agg(F.array_sort(F.collect_set("place")).alias("_places")).select(
        F.col("key").alias("_key"), F.col("row").alias("_row"), "_places")


def without(text: str | None, places: np.ndarray | None, min_repeat: int) -> tuple[str | None, list[dict]]:
    """A text without its runs of repeated chunks of at least ``min_repeat`` bytes, and those runs in code points."""
    if text is None or places is None:
        return text, []
    start, end = places >> 32, places & 0xFFFFFFFF
    new_run = np.append(True, start[1:] != end[:-1])
    start, end = start[new_run], end[np.append(new_run[1:], True)]
    long = end - start >= min_repeat
    data, kept, removed, done, chars = text.encode(), [], [], 0, 0
    for a, b in zip(start[long].tolist(), end[long].tolist()):
        kept.append(data[done:a].decode())
        chars += len(kept[-1])
        removed.append({"start": chars, "end": (chars := chars + len(data[a:b].decode()))})
        done = b
    return "".join(kept) + data[done:].decode(), removed


def drop_repeated_passages(docs: DataFrame, *, key: str = "doc_id", text: str = "text", min_repeat: int = MIN_REPEAT,
                           removed: str = "removed") -> DataFrame:
    """``docs`` without the passages that occur earlier in the corpus.

    Earlier means in a document with a smaller key, or before in the same one. Each chunk's first occurrence stays.
    Neighbouring repeated chunks are joined, and runs under ``min_repeat`` bytes are left alone as common phrases.
    ``removed`` lists what was taken out: start and end in code points of the original text; it replaces a column of that
    name. Null texts stay null; a copy of an earlier text becomes empty. Different texts that share a key are told apart,
    and follow each other in an order of their own. Rows that repeat as a whole are one document: all lose the same passages.
    """
    keep_batches_short(docs.sparkSession)
    docs, back = set_aside(docs.drop(removed), "_row", "_key", "_places", "_cut")
    shared = store(docs.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("n")).where("n > 1").select("_key"), "shared-keys")
    named = docs.join(shared, F.col(key).eqNullSafe(F.col("_key")), "left").withColumn(
        "_row", F.when(F.col("_key").isNull() & F.col(key).isNotNull(), F.lit(0)).otherwise(F.xxhash64(F.coalesce(text, F.lit(""))))).drop("_key")
    spans = repeated_spans(named, key, text)

    @F.pandas_udf(T.StructType().add("text", "string").add("removed", T.ArrayType(T.StructType().add("start", "integer").add("end", "integer"))))
    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without(t, p, min_repeat) for t, p in zip(texts, places)], columns=["text", "removed"])
    placed = named.join(spans, F.col(key).eqNullSafe(F.col("_key")) & (named["_row"] == spans["_row"]), "left").withColumn("_cut", cut(text, "_places"))
    return placed.select(*[F.col("_cut.text").alias(text) if c == text else F.col(c) for c in docs.columns],
                         F.col("_cut.removed").alias(removed)).withColumnsRenamed(back)
