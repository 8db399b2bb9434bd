"""Text folding and key building as built-in column expressions (no Python per row)."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll import presets


def _latin_ranges():
    for lo, hi in ((0x00A0, 0x0250), (0x1E00, 0x1F00)):
        yield from (chr(cp) for cp in range(lo, hi))


def _strip_marks(ch: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))


def _ascii_fold_table() -> tuple[str, str, dict[str, str]]:
    """Accented Latin letters -> base letter, built from Unicode decompositions.

    Returns the one-to-one part (for ``translate``) and the few letters spelled with two.
    """
    src, dst, multi = [], [], {}
    for ch in _latin_ranges():
        if ch in presets.LATIN_SPECIAL_LETTERS:
            continue
        base = _strip_marks(ch).lower()
        if len(base) == 1 and base != ch and base.isascii() and base.isalnum():
            src.append(ch)
            dst.append(base)
    for ch, base in presets.LATIN_SPECIAL_LETTERS.items():
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
        else:
            multi[ch] = base
    return "".join(src), "".join(dst), multi


def _mark_strip_table() -> tuple[str, str]:
    """Characters that lose a combining mark under NFKD -> what remains (one character)."""
    src, dst = [], []
    for ch in _latin_ranges():
        stripped = _strip_marks(ch)
        if len(stripped) == 1 and stripped != ch:
            src.append(ch)
            dst.append(stripped)
    return "".join(src), "".join(dst)


_FOLD_SRC, _FOLD_DST, _FOLD_MULTI = _ascii_fold_table()
_MARK_SRC, _MARK_DST = _mark_strip_table()
_MOJIBAKE_RE = "[" + "".join(presets.MOJIBAKE_MARKS) + "]"


def normalize_text(c: Column) -> Column:
    """Lower-case ASCII words: lower, transliterate Latin letters, blank the rest, squeeze, trim."""
    x = F.translate(F.lower(c), _FOLD_SRC, _FOLD_DST)
    for ch, base in _FOLD_MULTI.items():
        x = F.replace(x, F.lit(ch), F.lit(base))
    return F.trim(F.regexp_replace(F.regexp_replace(x, r"\p{M}+", ""), r"[^a-z0-9+\-]+", " "))


def repair_mojibake(c: Column, marks: list[str] | None = None) -> Column:
    """Re-read text whose UTF-8 bytes were decoded as Latin-1, when a damage mark is present.

    Characters above U+00FF are dropped, the rest are taken as Latin-1 bytes and decoded as
    UTF-8; bytes that do not decode are dropped.
    """
    pattern = _MOJIBAKE_RE if marks is None else "[" + "".join(marks) + "]"
    latin1 = F.regexp_replace(c, r"[^\x{0000}-\x{00FF}]", "")
    decoded = F.make_valid_utf8(F.encode(latin1, "ISO-8859-1").cast("string"))
    repaired = F.regexp_replace(decoded, "\ufffd", "")
    return F.when(c.rlike(pattern), repaired).otherwise(c)


def squeeze_spaces(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)\s+", " ")


def name_key(c: Column) -> Column:
    """Join key for product names: repaired, squeezed, trimmed, lower-cased; accents kept."""
    return F.lower(F.trim(squeeze_spaces(repair_mojibake(c))))


def fold_text(c: Column) -> Column:
    """Legacy fold: repair, lower, strip combining marks, keep a-z 0-9 / + -, squeeze, trim."""
    x = F.translate(F.lower(repair_mojibake(c)), _MARK_SRC, _MARK_DST)
    x = F.regexp_replace(F.regexp_replace(x, r"\p{M}+", ""), r"(?U)[^a-z0-9\s/+\-]", " ")
    x = F.trim(squeeze_spaces(x))
    return F.coalesce(x, F.lit(""))


def tokens(c: Column, stop_words: list[str] | None = None) -> Column:
    """Word tokens of the legacy fold without stop words; order and repeats kept."""
    stop = presets.STOP_WORDS if stop_words is None else stop_words
    return F.filter(F.split(fold_text(c), " "), lambda t: (t != "") & ~t.isin(stop))


def word_set(c: Column) -> Column:
    """Distinct non-empty space-separated words of already normalised text."""
    return F.array_distinct(F.filter(F.split(c, " "), lambda t: t != ""))


def trim_all(c: Column) -> Column:
    """Trim every kind of white space (Spark's trim removes only the space character)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def row_identity(columns: Sequence[str]) -> Column:
    """SHA-256 of all columns of a row, as hex digits; equal rows, and only they, share it."""
    opts = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), opts), 256)
