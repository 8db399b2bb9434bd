"""Benchmark decontamination: find passages of test items in documents with one Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import keep_batches_short
from tillroll.session import materialize

#: ASCII letters become lower case, digits and all bytes above ASCII stay, anything else separates words.
NORMAL = bytes(c | 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: Characters of patterns in one automaton; each takes about 40 bytes in every Python worker.
AUTOMATON_CHARS = 5_000_000

FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMAL).split()


def item_windows(benchmark: DataFrame, window: int, key: str, text: str) -> DataFrame:
    """Each different window of the items once, as (pattern, words, items): its number of words and the ids that hold it."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, item_text in zip(batch["item"], batch["text"]):
                words = words_of(item_text)
                parts = [words[at:at + window] for at in range(max(1, len(words) - window + 1) if words else 0)]
                rows += [(f" {b' '.join(part).decode()} ", len(part), item) for part in parts]
            yield pd.DataFrame(rows, columns=["pattern", "words", "item"])
    items = benchmark.select(F.col(key).cast("string").alias("item"), F.col(text).alias("text"))
    return (items.mapInPandas(cut, "pattern string, words int, item string").groupBy("pattern", "words")
            .agg(F.array_sort(F.collect_set("item")).alias("items")))


def automata(windows: DataFrame, chars: int) -> Iterator[ahocorasick.Automaton]:
    """Automata over about ``chars`` characters of windows each, one at a time; each finds (number of words, ids of items)."""
    total = windows.agg(F.coalesce(F.sum(F.length("pattern")), F.lit(0))).first()[0]
    n = -(-total // chars)
    for part in range(n):
        automaton = ahocorasick.Automaton()
        for pattern, words, items in windows.where(F.pmod(F.xxhash64("pattern"), F.lit(n)) == part).toLocalIterator():
            automaton.add_word(pattern, (words, items))
        if len(automaton):
            automaton.make_automaton()
            yield automaton


def find_items(text: str | None, automaton: ahocorasick.Automaton | None, spans: list = (), items: list = ()) -> dict:
    """Words of one text, those inside any occurrence of a window, the items found, and spans in the original text.

    ``spans`` and ``items`` are what earlier automata have found in the same text.
    """
    words = words_of(text)
    line = f" {b' '.join(words).decode()} "
    found = list(automaton.iter(line)) if automaton else []
    if not found and not len(spans):
        return {"n_words": len(words), "n_hit": 0, "items": [], "spans": []}
    places = [m.span() for m in WORD.finditer(text)]
    hit = np.zeros(len(words) + 1, bool)
    gap_before = np.cumsum(np.frombuffer(line.encode("utf-32-le"), "<u4") == 32) - 1
    items = set(items)
    for end, (length, ids) in found:
        hit[gap_before[end] - length:gap_before[end]] = True
        items.update(ids)
    starts = [a for a, _ in places]
    for span in spans:
        hit[np.searchsorted(starts, span["start"]):np.searchsorted(starts, span["end"])] = True
    edges = np.flatnonzero(np.diff(hit, prepend=False)).reshape(-1, 2).tolist()
    spans = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in edges]
    return {"n_words": len(words), "n_hit": int(hit.sum()), "items": sorted(items), "spans": spans}


def _scan(automaton: ahocorasick.Automaton | None, docs: DataFrame, text: str, spans: Column, items: Column) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series, spans: pd.Series, items: pd.Series) -> pd.DataFrame:
        rows = [find_items(*row) for row in zip(texts, [shared.value] * len(texts), spans, items)]
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans"])
    return scan(F.col(text), spans, items)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, *, found: str = "found", window: int = 13, text: str = "text",
                   item_key: str = "item_id", item_text: str = "text", automaton_chars: int = AUTOMATON_CHARS) -> DataFrame:
    """``docs`` with a column ``found``: n_words, n_hit, items and spans.

    A window is ``window`` consecutive words of an item, or all words of a shorter item. Hit words lie inside any
    occurrence of a window; ``spans`` are their places in the original text, in code points. Texts are scanned once
    against one automaton of the whole benchmark. A benchmark that one automaton can't hold is dealt to several,
    built and scanned one after the other over a stored copy, so memory stays the same. Null texts have no words; items
    without words match nothing; items without an id are found but not listed. ``found`` replaces a column of that name.
    """
    keep_batches_short(docs.sparkSession)
    docs = docs.drop(found)
    spans, earlier = F.array().cast("array<struct<start:int,end:int>>"), F.array().cast("array<string>")
    scanned = None
    for automaton in automata(materialize(item_windows(benchmark, window, item_key, item_text)), automaton_chars):
        if scanned is not None:
            docs, spans, earlier = materialize(scanned), F.col(f"{found}.spans"), F.col(f"{found}.items")
        scanned = docs.withColumn(found, _scan(automaton, docs, text, spans, earlier))
    return docs.withColumn(found, _scan(None, docs, text, spans, earlier)) if scanned is None else scanned


def is_contaminated(found: str = "found", share: int = 20) -> Column:
    """At least one word in ``share`` lies inside a benchmark passage."""
    return (F.col(f"{found}.n_hit") > 0) & (share * F.col(f"{found}.n_hit") >= F.col(f"{found}.n_words"))
