"""Near-duplicate documents by SimHash fingerprints, linked through deletion-variant signatures."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import keep_batches_short, set_aside
from tillroll.operators.components import connected_components
from tillroll.session import materialize

#: Shingles hashed before their bits are added up; bounds the memory that a very long text takes.
BLOCK = 1 << 16


def simhash(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of a text: a bit is 1 if it is set in over half of the shingles' hashes.

    ASCII letters are lower-cased and words are separated by ASCII white space. A text of fewer words than a
    shingle is one shingle; a text without words has the fingerprint 0.
    """
    joined = b" ".join((text or "").encode().lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    n = max(1, len(gaps) + 2 - shingle)
    starts = np.append(0, gaps[:n - 1] + 1)
    ends = np.append(gaps[shingle - 1:], len(joined))[:n]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        spans = zip(starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: str, shingle: int) -> Column:
    """SimHash column of the texts in column ``text``."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")
    return hashed(F.col(text))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, end) of the fewest segments of which one holds at most one of ``max_bits`` differing bits."""
    n = max_bits // 2 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return list(zip(cuts, cuts[1:]))


def _mask(first: int, end: int, without: int | None = None) -> Column:
    bits = ((1 << end) - (1 << first)) & ~(0 if without is None else 1 << without)
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of nodes whose fingerprints differ in at most ``max_bits`` bits, each pair once.

    ``prints`` has one row (node, print) per distinct fingerprint. Every fingerprint is indexed under each of its
    segments with one bit wiped out. Two segments that differ in at most one bit share such a variant, so an
    equality join finds all pairs; their full distance is then checked. A pair that shares several variants is
    kept at the first of them only.
    """
    segments = _segments(max_bits)
    variants = prints.select("node", "print", F.posexplode(F.array(*[
        F.col("print").bitwiseAND(_mask(first, end, bit)) for first, end in segments for bit in range(first, end)]))
        .alias("wiped", "variant"))
    a, b = variants.alias("a"), variants.alias("b")
    differ = F.col("a.print").bitwiseXOR(F.col("b.print"))
    wiped = F.col("a.wiped")
    first_shared = wiped.isin([first for first, _ in segments]) | F.expr(
        "shiftright(a.print ^ b.print, a.wiped) & 1L = 1L")
    for first, end in segments[:-1]:
        first_shared &= (wiped < end) | (F.bit_count(differ.bitwiseAND(_mask(first, end))) > 1)
    same = (wiped == F.col("b.wiped")) & (F.col("a.variant") == F.col("b.variant"))
    return a.join(b, same & (F.col("a.print") < F.col("b.print")) & (F.bit_count(differ) <= max_bits) & first_shared
                  ).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def near_duplicates(docs: DataFrame, *, shingle: int = 4, max_bits: int = 4, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns (key, print, component): one row for each row of ``docs``, the signed fingerprint, and the smallest key
    that can be reached over links of at most ``max_bits`` differing bits. Equal fingerprints are joined first, so a
    large group of copies enters the search once. Null and blank texts have fingerprint 0 and link like any other.
    Other columns of ``docs`` are not read. An empty table gives an empty result.
    """
    keep_batches_short(docs.sparkSession)
    prints = materialize(docs.select(F.col(key).alias("node"), fingerprint(text, shingle).alias("print")))
    distinct = materialize(prints.groupBy("print").agg(F.min("node").alias("node")))
    roots = connected_components(close_pairs(distinct, max_bits))
    groups = materialize(distinct.join(roots, "node", "left").select("print", F.coalesce("root", "node").alias("component")))
    return prints.join(groups, "print").select(F.col("node").alias(key), "print", "component")


def drop_near_duplicates(docs: DataFrame, *, shingle: int = 4, max_bits: int = 4, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """``docs`` with one document left of each group of near duplicates: the one with the smallest key.

    Rows that share a key are told apart by their fingerprints. If the document that stays is repeated, one of its rows stays.
    """
    docs, back = set_aside(docs, "_n", "_print", "_found", "_row")
    rows = near_duplicates(docs, shingle=shingle, max_bits=max_bits, key=key, text=text)
    first = F.min(F.when(F.col(key) == F.col("component"), F.col("print")))
    keys = rows.groupBy(key).agg(F.count("*").alias("_n"), first.alias("_print"))
    keys = materialize(keys.where((F.col("_n") > 1) | F.col("_print").isNull()))
    single = docs.join(keys.select(key), key, "left_anti").select(docs.columns)
    again = keys.where(F.col("_print").isNotNull()).select(key, "_print")
    if again.isEmpty():
        return single.withColumnsRenamed(back)
    repeated = docs.join(again, key).withColumn("_found", fingerprint(text, shingle)).where("_found = _print")
    one = repeated.groupBy(key).agg(F.min_by(F.struct(*docs.columns), F.coalesce(text, F.lit(""))).alias("_row"))
    return single.unionByName(one.select("_row.*")).withColumnsRenamed(back)
