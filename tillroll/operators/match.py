"""Product matching against the menu: distinct keys, similarity joins and the product mapping.

Matching never touches line-level rows: it scores distinct normalised products against the
menu and the result is joined back to lines as a dimension.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import presets
from tillroll.functions import rules, text
from tillroll.functions.similarity import Shelf
from tillroll.schemas import require_columns
from tillroll.session import store

MENU_BLOCK = 4096    #: menu rows that each product is searched for in at once


def spread(keys: DataFrame) -> DataFrame:
    """Spread distinct keys over every core before the menu is searched for each.

    Adaptive execution sizes partitions by the keys' bytes and would pack a small key set into one task.
    """
    return keys.repartition(keys.sparkSession.sparkContext.defaultParallelism)


def prepare_menu(menu: DataFrame) -> DataFrame:
    """Menu rows with order kept, normalised text, word set, legacy fold and tokens."""
    require_columns(menu, ["menu_item", "menu_category"], "menu")
    if "menu_ord" not in menu.columns:
        raise ValueError("menu needs a menu_ord column that fixes its row order")
    if "fc_type" not in menu.columns:
        menu = menu.withColumn("fc_type", F.lit(None).cast("string"))
    return menu.select(
        F.col("menu_ord").cast("int").alias("menu_ord"), "menu_category", "menu_item", "fc_type",
        text.normalize_text(F.col("menu_item")).alias("menu_item_norm"),
        text.tokens(F.col("menu_item")).alias("menu_tokens"),
    )


def distinct_products(lines: DataFrame, key_col: str = "product_line") -> DataFrame:
    """Distinct non-null raw keys with their normalised text."""
    if key_col not in lines.columns:
        raise ValueError(f"key column {key_col!r} not found")
    return (lines.select(F.col(key_col).alias("product_raw")).where(F.col("product_raw").isNotNull())
            .distinct().withColumn("product_norm", text.normalize_text(F.col("product_raw"))))


def modal_product_line(lines: DataFrame, key_col: str = "product_name", line_col: str = "product_line") -> DataFrame:
    """For products keyed by another column: their most frequent normalised product line.

    Ties go to the lowest value; keys whose lines are all null get null.
    """
    keys = distinct_products(lines, key_col)
    modal = (lines.where(F.col(key_col).isNotNull() & F.col(line_col).isNotNull())
             .select(F.col(key_col).alias("product_raw"), text.normalize_text(F.col(line_col)).alias("_ln"))
             .groupBy("product_raw").agg(F.mode("_ln", deterministic=True).alias("product_line")))
    return keys.join(modal, "product_raw", "left")


BEST = T.StructType().add("menu_item", "string").add("menu_category", "string").add("score", "double").add("compared", "long").add("shares", "boolean")


def _better_in(shelf: Shelf, named: list[tuple[str, str]], find: Callable[[Shelf, pd.Series, pd.Series], list]):
    """Function of (text, words, best so far) that searches one block of the menu."""
    columns = BEST.names

    def better(texts: pd.Series, words: pd.Series, best: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (place, score, compared, *shares), before in zip(find(shelf, words, texts), best.itertuples(index=False)):
            now = (all(shares), score)       # in a search that asks for shared words, a row with one beats all without
            total = before.compared + compared
            out.append((*named[place], score, total, now[0]) if now > (before.shares, before.score) else (*before[:3], total, before.shares))
        return pd.DataFrame(out, columns=columns)
    return F.pandas_udf(better, BEST)


def _search_menu(texts: DataFrame, menu: DataFrame, find: Callable[[Shelf, pd.Series, pd.Series], list]) -> DataFrame:
    """``texts`` (``_text``, ``_words``) with ``_best``: the row of ``menu`` to which ``find`` gives the highest score.

    The menu is taken in its order and in blocks, so that a long one never lies in one place as a whole; a later row must
    beat the best row of the blocks before it.
    """
    rows = menu.select("menu_item", "menu_category", "_menu_words", "_menu_text").orderBy("menu_ord", "menu_item", "menu_category")
    none = F.struct(F.lit(None).cast("string").alias("menu_item"), F.lit(None).cast("string").alias("menu_category"),
                    F.lit(-1.0).alias("score"), F.lit(0).cast("long").alias("compared"), F.lit(False).alias("shares"))
    found = texts.withColumn("_best", none)
    for number, block in enumerate(itertools.batched(rows.toLocalIterator(), MENU_BLOCK)):
        search = _better_in(Shelf([r["_menu_words"] for r in block], [r["_menu_text"] for r in block]),
                            [(r["menu_item"], r["menu_category"]) for r in block], find)
        found = (store(found) if number else found).withColumn("_best", search("_text", "_words", "_best"))
    return found


def token_set_match(products: DataFrame, menu: DataFrame, col: str = "product_norm") -> DataFrame:
    """Best menu item for each distinct normalised text by token-set score.

    Highest score wins, the lowest menu_ord on ties; the score is truncated to an integer after
    choosing. Item and category are given however low the score; an empty menu gives nulls and 0.
    """
    best = token_set_search(products.select(F.col(col).alias("_norm")), menu)
    out = products.join(best.select("_norm", "best_match_item", "match_category", F.floor("score").cast("int").alias("score")),
                        products[col] == best["_norm"], "left").drop("_norm")
    return out.withColumn("score", F.coalesce(F.col("score"), F.lit(0)))


def token_set_search(norms: DataFrame, menu: DataFrame) -> DataFrame:
    """Each distinct text of ``_norm`` with its best menu row, the exact score, and the menu rows ``compared`` by characters."""
    texts = spread(norms.where(F.col("_norm").isNotNull()).distinct()).select(
        "_norm", F.col("_norm").alias("_text"), text.word_set(F.col("_norm")).alias("_words"))
    norm = F.coalesce("menu_item_norm", F.lit(""))
    items = prepare_menu(menu).withColumns({"_menu_text": norm, "_menu_words": text.word_set(norm)})
    found = _search_menu(texts, items, lambda shelf, words, _: [shelf.best_token_set(list(w)) for w in words])
    return found.select("_norm", F.col("_best.menu_item").alias("best_match_item"), F.col("_best.menu_category").alias("match_category"),
                        F.greatest("_best.score", F.lit(0.0)).alias("score"), "_best.compared")


def is_fc_decision(rule_fc, category, score, norm, threshold: int = presets.FC_MATCH_THRESHOLD,
                   categories: Sequence[str] | None = None,
                   category_min_score: int = presets.FC_CATEGORY_MIN_SCORE,
                   blocked_word: str = presets.FC_BLOCK_FIRST_WORD):
    """Rule flag, or an FC-category match scoring at least 60, or any match at the threshold;
    never for a product whose first word is the blocked word."""
    cats = presets.FC_CATEGORIES if categories is None else list(categories)
    cat_fc = F.coalesce(category.isin(cats), F.lit(False)) & (score >= category_min_score)
    decision = F.coalesce(rule_fc, F.lit(False)) | cat_fc | (score >= threshold)
    blocked = (norm == blocked_word) | norm.startswith(blocked_word + " ")
    return decision & ~F.coalesce(blocked, F.lit(False))


def map_products(lines: DataFrame, menu: DataFrame, threshold: int = presets.FC_MATCH_THRESHOLD,
                 key_col: str = "product_line", allow: Sequence[str] | None = None,
                 deny: Sequence[str] | None = None, with_rule: bool = False) -> DataFrame:
    """Main product mapping: one row per distinct raw key with match, score and the FC decision.

    ``with_rule`` adds ``rule_fc``, what the word patterns alone decide.
    """
    # stored, as the optimizer would otherwise normalise the text of every line, and read the lines once for each use
    products = store(distinct_products(lines, key_col), "products")
    if key_col == "product_line":
        products = products.withColumn("product_line", F.col("product_norm"))
    elif "product_line" in lines.columns:
        modal = modal_product_line(lines, key_col, "product_line").select("product_raw", "product_line")
        products = products.join(modal, "product_raw", "left")
    else:
        products = products.withColumn("product_line", F.lit(None).cast("string"))
    a = presets.FC_ALLOW_PATTERNS if allow is None else allow
    d = presets.FC_DENY_PATTERNS if deny is None else deny
    rule_fc = rules.allow_deny(F.coalesce(F.col("product_line"), F.lit("")), a, d)
    matched = token_set_match(products, menu)
    return matched.select(
        "product_raw", "product_norm", "product_line", "best_match_item", "match_category", "score",
        is_fc_decision(rule_fc, F.col("match_category"), F.col("score"), F.col("product_norm"), threshold)
        .alias("is_food_corner_auto"), *([rule_fc.alias("rule_fc")] if with_rule else []))


def threshold_outcomes(labelled: DataFrame, mapping: DataFrame) -> DataFrame:
    """How well the automatic flag agrees with manual labels at every threshold from 0 to 100, and which agrees best.

    ``labelled`` has ``product_norm`` and ``manual_label`` ("yes" or "no") of each line. Each product of ``mapping`` has a highest
    threshold at which it is still flagged, so all thresholds follow from one count of lines by that level.
    """
    never = ~is_fc_decision(F.lit(True), F.col("match_category"), F.col("score"), F.col("product_norm"))
    always = is_fc_decision(F.col("rule_fc"), F.col("match_category"), F.col("score"), F.col("product_norm"), threshold=101)
    levels = mapping.select("product_norm", F.when(never, -1).when(always, 101).otherwise(F.col("score")).alias("level")).distinct()
    counts = labelled.groupBy("product_norm", "manual_label").agg(F.count(F.lit(1)).alias("n")).join(levels, "product_norm")
    by_level = counts.groupBy("level").agg(*[F.sum(F.when(F.col("manual_label") == v, F.col("n")).otherwise(0)).alias(v) for v in ("yes", "no")])
    flagged, total = F.col("level") >= F.col("threshold"), lambda c, when: F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0)).cast("bigint")
    thresholds = labelled.sparkSession.range(101).select(F.col("id").cast("int").alias("threshold"))
    outcomes = thresholds.join(F.broadcast(by_level), F.lit(True), "left").groupBy("threshold").agg(     # at most 103 levels
        total("yes", flagged).alias("true_yes"), total("no", flagged).alias("false_yes"),
        total("yes", ~flagged).alias("false_no"), total("no", ~flagged).alias("true_no"))
    hit, wrong, missed = (F.col(c).cast("double") for c in ("true_yes", "false_yes", "false_no"))
    rated = outcomes.select("*", F.try_divide(hit, hit + wrong).alias("precision"), F.try_divide(hit, hit + missed).alias("recall"),
                            F.try_divide(2 * hit, 2 * hit + wrong + missed).alias("f1"))
    best = rated.where("f1 is not null").agg(F.max(F.struct("f1", "threshold"))["threshold"]).scalar()
    return rated.withColumn("best", F.coalesce(F.col("threshold") == best, F.lit(False)))


def product_catalog(legacy_lines: DataFrame) -> DataFrame:
    """Legacy catalogue: line counts per (EAN, product) with folded text and tokens."""
    return (legacy_lines.where(F.col("ean").isNotNull() & F.col("product").isNotNull())
            .groupBy("ean", "product").agg(F.count(F.lit(1)).alias("lines_count"))
            .withColumns({"product_norm": text.fold_text(F.col("product")),
                          "prod_tokens": text.tokens(F.col("product"))}))


def hybrid_match(catalog: DataFrame, menu: DataFrame, threshold: float = presets.HYBRID_MATCH_THRESHOLD) -> DataFrame:
    """Legacy matching: 0.6 token Jaccard + 0.4 sequence ratio against menu rows sharing a token.

    Products sharing no token with any menu row are scored against all rows. Below the threshold
    the item and category are empty strings and the score stays; no tokens gives score 0.
    """
    best = hybrid_search(catalog, menu)
    score = F.coalesce(F.col("_score"), F.lit(0.0))
    ok = score >= threshold
    return catalog.join(best, "product", "left").select(
        "ean", "product", "lines_count",
        F.when(ok, F.col("_item")).otherwise(F.lit("")).alias("match_item"),
        F.when(ok, F.col("_category")).otherwise(F.lit("")).alias("match_category"),
        score.alias("score"), ok.alias("is_food_corner_auto"))


def hybrid_search(catalog: DataFrame, menu: DataFrame) -> DataFrame:
    """Each distinct product with tokens: its best menu row, the score, and the menu rows ``compared`` by characters."""
    products = spread(catalog.where(F.size("prod_tokens") > 0).select("product").distinct())
    texts = products.select("product", text.fold_text(F.col("product")).alias("_text"), F.array_distinct(text.tokens(F.col("product"))).alias("_words"))
    items = prepare_menu(menu).withColumns({"_menu_text": text.fold_text(F.col("menu_item")), "_menu_words": F.array_distinct("menu_tokens")})
    found = _search_menu(texts, items, lambda shelf, words, folded: [shelf.best_hybrid(list(w), t) for w, t in zip(words, folded)])
    return found.select("product", F.col("_best.menu_item").alias("_item"), F.col("_best.menu_category").alias("_category"),
                        F.greatest("_best.score", F.lit(0.0)).alias("_score"), F.col("_best.compared").alias("compared"))
