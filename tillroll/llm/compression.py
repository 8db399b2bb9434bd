"""Quality rules from how well a text compresses, beside plain counts of words, symbols and repeats."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import keep_batches_short

Bands = tuple[tuple[int, float, float], ...]

#: Bytes of a text from which a band holds, and the lowest and highest ratio of plain to compressed size in it.
#: Encoded or random data stays near 1, prose between 1.5 and 3, repeated phrases go far beyond.
BANDS = ((0, 0.0, 2.3), (200, 1.1, 2.6), (400, 1.2, 3.0), (1600, 1.35, 3.5), (12800, 1.4, 4.5))
CHUNK = 2048         #: bytes of the fixed chunks of a longer text
BAD_CHUNKS = 0.25    #: share of chunks outside their band from which a text is rejected
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

GOOD_SHARE = 0.999   #: share of good texts of one length that a learned limit lets pass before its margin
MARGIN = 0.03        #: added to that ratio
ENOUGH = 30          #: good texts that a length needs for a limit of its own

STATS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double, "
         "bad_chunks double, band_ok boolean")


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside windows that occur twice or more, the first occurrence included."""
    if len(words) <= window:
        return 0
    ids = {w: i for i, w in enumerate(dict.fromkeys(words))}
    word = np.fromiter(map(ids.__getitem__, words), np.int64, len(words))
    starts, ranks = np.arange(len(words)), word
    for offset in range(1, window):
        # number the distinct sequences that are one word longer; only those that repeat can grow on
        inside = starts < len(words) - offset
        starts = starts[inside]
        _, ranks, counts = np.unique(ranks[inside] * len(ids) + word[starts + offset], return_inverse=True, return_counts=True)
        repeat = counts[ranks] > 1
        starts, ranks = starts[repeat], ranks[repeat]
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def in_band(size: int, ratio: float, bands: Bands = BANDS) -> bool:
    low, high = next((low, high) for start, low, high in reversed(bands) if size >= start)
    return low <= ratio <= high


def compression_ratio(data: bytes, packer: zstandard.ZstdCompressor) -> float:
    """Ratio of plain to compressed size, as reported; 1 for no data."""
    return round(len(data) / len(packer.compress(data)), 4) if data else 1.0


def text_stats(text: str | None, packer: zstandard.ZstdCompressor, bands: Bands = BANDS) -> tuple:
    """Counts and compression verdict of one whole text, in the order of ``STATS``; an empty text is in its band."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    word_chars = len(text) - sum(text.count(c) for c in " \t\n\v\f\r")
    ratio = len(data) / len(packer.compress(data)) if data else 1.0
    chunks = [data[at:at + CHUNK] for at in range(0, len(data), CHUNK)] if len(data) > CHUNK else []
    bad = float(np.mean([not in_band(len(c), len(c) / len(packer.compress(c))) for c in chunks])) if chunks else 0.0
    return (len(words), word_chars, len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), round(ratio, 4), round(bad, 4), in_band(len(data), ratio, bands) and bad < BAD_CHUNKS)


def compression_stats(docs: DataFrame, text: str = "text", bands: Bands = BANDS) -> Column:
    """Struct column of ``STATS`` for every whole text. Null counts as an empty text.

    Texts are compressed as a whole and in fixed chunks. Limits depend on the length, as short texts compress less.
    ``band_ok`` is false for repetitive or incompressible texts, or if a quarter of the chunks are. ``bands`` hold for whole
    texts; chunks, of which a long text has many, keep the wide ones.
    """
    keep_batches_short(docs.sparkSession)

    @F.pandas_udf(STATS)
    def stats(texts: pd.Series) -> pd.DataFrame:
        packer = zstandard.ZstdCompressor(level=3)
        return pd.DataFrame([text_stats(t, packer, bands) for t in texts], columns=[f.split()[0] for f in STATS.split(", ")])
    return stats(F.col(text))


def fails_base(stats: Column) -> Column:
    """Too few words, or over a fifth of them in repeated five-word windows."""
    return (stats["n_words"] < 10) | (100 * stats["n_repeat_words"] > 20 * stats["n_words"])


def labelled_ratios(docs: DataFrame, good: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Length class and compression ratio of every text whose key is in ``good``; empty texts have none.

    Texts are compressed before their labels are looked up, so no text is sent between tasks.
    """
    keep_batches_short(docs.sparkSession)

    @F.pandas_udf("double")
    def ratio(texts: pd.Series) -> pd.Series:
        packer = zstandard.ZstdCompressor(level=3)
        return pd.Series([compression_ratio(t.encode(), packer) for t in texts], dtype="float64")
    size = F.octet_length(text)
    rated = docs.where(size > 0).select(key, F.floor(2 * F.log2(size)).cast("int").alias("length"), ratio(text).alias("ratio"))
    return rated.join(good, key).select("length", "ratio")


def learn_bands(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "quality") -> Bands:
    """Bands whose upper limits lie just above the ratios of texts labelled good (1), for each half doubling of the length.

    Texts of symbols or separators compress better than prose of their length, by less than the wide ``BANDS`` leave room for.
    All good texts are read, and limits are exact quantiles: rounded ratios have few distinct values. Lengths with fewer texts than
    ``ENOUGH`` keep the wide limit.
    """
    good = labels.where(F.col(label) == 1).select(key).distinct()
    limits = {r.length: r.limit + MARGIN for r in labelled_ratios(docs, good, key, text).groupBy("length").agg(
        F.count("*").alias("n"), F.percentile("ratio", GOOD_SHARE).alias("limit")).where(F.col("n") >= ENOUGH).collect()}
    starts = {start for start, _, _ in BANDS} | {math.ceil(2 ** (half / 2)) for n in limits for half in (n, n + 1)}
    wide = {start: next((low, high) for at, low, high in reversed(BANDS) if start >= at) for start in sorted(starts)}
    return tuple((start, low, min(high, limits.get(math.floor(2 * math.log2(start)) if start else -1, high))) for start, (low, high) in wide.items())
