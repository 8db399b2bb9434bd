"""Fill-in-the-middle examples: a text is cut at two token ends and its middle moves behind the rest."""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.text import keep_batches_short

#: White space with the word after it, or white space that ends the text.
TOKEN = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
ALL_TOKENS = regex.compile(f"({TOKEN})*")

#: What stands before each part of a rearranged text. A text that holds one of them stays as it is.
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")


def token_ends(text: str) -> list[int]:
    """Where each token ends. One match of the whole text keeps every repetition of its group."""
    return ALL_TOKENS.fullmatch(text).ends(1)


@F.pandas_udf(T.StructType().add("n", "long").add("first", "integer").add("second", "integer"))
def _cuts(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    rows = []
    for text, a, b in zip(texts, one, other):
        ends = [0, *token_ends(text)]
        first, second = sorted((a % len(ends), b % len(ends)))
        rows.append((len(ends) - 1, ends[first], ends[second]))
    return pd.DataFrame(np.array(rows, np.int64).reshape(-1, 3), columns=["n", "first", "second"])


def _draws(key: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 for each row. They follow from seed and key alone, so a repeated run draws them again."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]


def fill_in_middle(docs: DataFrame, *, key: str = "doc_id", text: str = "text", seed: int = 42, changed: int = 50,
                   suffix_first: int = 80, out: str = "infill") -> DataFrame:
    """``docs`` with a struct ``out``: n (tokens), form, prefix_chars, middle_chars (code points) and output.

    Both cuts are drawn evenly from the token ends and the start of the text. ``changed`` percent of texts are rearranged:
    ``suffix_first`` percent of those as ``spm`` (suffix, prefix, middle), the others as ``psm``. The rest, empty texts and
    texts that hold a mark are ``plain``: output is the text, and the lengths are null. A null text counts as empty, a null
    key as an empty one; rows of equal key and text give equal results. ``out`` replaces a column of that name.
    """
    keep_batches_short(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    one, other, change, order = _draws(key, seed)
    marked = F.lit(False)
    for mark in MARKS:
        marked = marked | F.contains(whole, F.lit(mark))
    form = (F.when((whole == "") | marked | (change % 100 >= changed), "plain")
            .when(order % 100 < suffix_first, "spm").otherwise("psm"))
    cut = docs.drop(out).select("*", _cuts(whole, one, other).alias(out))
    n, first, second = (F.col(f"{out}.{c}") for c in ("n", "first", "second"))
    prefix, middle, suffix = (F.substring(whole, F.lit(1), first), F.substring(whole, first + 1, second - first),
                              F.substring(whole, second + 1, F.length(whole)))
    moved = (F.when(form == "plain", whole)
             .when(form == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
             .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    return cut.withColumn(out, F.struct(
        n.alias("n"), form.alias("form"), F.when(form != "plain", first.cast("long")).alias("prefix_chars"),
        F.when(form != "plain", (second - first).cast("long")).alias("middle_chars"), moved.alias("output")))


def restore(output: Column, form: Column) -> Column:
    """The text that an output was made of."""
    def after(mark: str) -> Column:
        part = F.split_part(output, F.lit(mark), F.lit(2))
        for other in MARKS:
            part = F.split_part(part, F.lit(other), F.lit(1))
        return part
    return F.when(form == "plain", output).otherwise(F.concat(after(PREFIX), after(MIDDLE), after(SUFFIX)))
