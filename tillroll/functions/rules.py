"""Ordered regular-expression rules compiled to built-in column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware classes (\b, \w, \s) and case-insensitive matching, as the rule lists expect.
_FLAGS = "(?iU)"


def pattern_union(patterns: Sequence[str], flags: str = _FLAGS) -> str:
    return flags + "|".join(f"(?:{p})" for p in patterns)


def matches_any(c: Column, patterns: Sequence[str], flags: str = _FLAGS) -> Column:
    """True when any pattern is found in the text; null text gives false."""
    if not patterns:
        return F.lit(False)
    return F.coalesce(c.rlike(pattern_union(patterns, flags)), F.lit(False))


def first_hit(c: Column, rules: Sequence[tuple[str, Sequence[str]]], default: str | None = None,
              flags: str = _FLAGS) -> Column:
    """Label of the first rule with a matching pattern, else ``default``."""
    out = None
    for label, patterns in rules:
        cond = c.rlike(pattern_union(patterns, flags))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


def allow_deny(c: Column, allow: Sequence[str], deny: Sequence[str]) -> Column:
    """True when an allow pattern matches and no deny pattern does; null text is false."""
    return matches_any(c, allow) & ~matches_any(c, deny)
