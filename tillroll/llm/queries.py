"""The operators applied to whole tables of a data folder; each query takes (spark, data_dir)."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (compression, contamination, infill, language, main_text, mixing, passages, pii, quality, sharding, simhash,
                          urls, vector_codes)
from tillroll.llm.text import held_out
from tillroll.session import store
from tillroll.sources.tables import read_table

SHARDS = 24


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard along a Hilbert curve over source, language and length."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"), "source", "lang", "n_chars")
    placed = sharding.hilbert_shards(docs, ["source", "lang", "n_chars"], ["doc_id"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"),
                         F.lit(None).cast("int").alias("grown_shard"), "source", "lang", "n_chars")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in an interleave of sources weighted by the square root of their size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    mixed = mixing.mix_sources(docs, mixing.tempered_weights(docs), ["doc_id"])
    return mixed.select("doc_id", "source", "mix.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is made of benchmark passages, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.find_benchmark(docs, read_table(spark, data_dir, "benchmark")).select("doc_id", "found")
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), F.col("found.n_hit").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"), F.col("found.items").alias("items"), F.col("found.spans").alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document, its share, and all languages found in it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.learn_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language.languages(docs, model).alias("languages"))
    main = F.get("languages", F.lit(0))
    return found.select("doc_id", "held_out", F.coalesce(main["lang"], F.lit("und")).alias("lang_pred"),
                        F.coalesce(main["share"], F.lit(0.0)).alias("score"), "languages")


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, compression ratio and verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    bands = compression.learn_bands(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    judged = docs.select("doc_id", compression.compression_stats(docs, bands=bands).alias("stats"))
    failed = compression.fails_base(F.col("stats"))
    stats = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[F.col(f"stats.{c}").alias(c) for c in stats], failed.alias("base_failed"),
                         (~failed & F.col("stats.band_ok")).alias("kept"), "stats.ratio", "stats.bad_chunks")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by its nearest labelled neighbours."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.learn_quality(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.quality(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id among its near duplicates."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    judged = urls.judge_urls(pages, urls.learn_urls(urls.examples(pages)))
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(spans: str, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans as kind:start:end."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    base = pii.KINDS[:4]
    found = docs.select("doc_id", pii.find_personal_data(docs).alias("found"))
    counts = [F.size(_of_kind("found", kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(_listed(_of_kind("found", *base)), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))


def unique_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that occur in earlier documents, and what was removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = passages.drop_repeated_passages(docs)
    return kept.select("doc_id", F.aggregate("removed", F.lit(0), lambda n, s: n + s["end"] - s["start"]).alias("removed_chars"),
                       F.col("removed").alias("removed_spans"), "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without menus, adverts, forms, comments and other surroundings."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = pages.select("page_id", "url", main_text.main_text(pages, main_text.learn_main_text()).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all vectors, the error of each and of its label, and a digest of the codebooks."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, books = vector_codes.compress(vectors, key="vec_id", vector="embedding", parts=4, entries=256, rounds=4)
    rows = store(coded, "vector-codes")
    by_label = rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its form, the lengths of its parts, and digests of output and restored text."""
    docs = infill.fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    made = [F.col(f"infill.{c}") for c in ("n", "form", "prefix_chars", "middle_chars")]
    restored = infill.restore(F.col("infill.output"), F.col("infill.form"))
    return docs.select("doc_id", *made, F.sha2("infill.output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
