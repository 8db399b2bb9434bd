"""Empty tables and columns named like an operator's own helpers. All rows are made up for these tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import language, mixing, quality, sharding, simhash

HELPERS = ["_row", "_slot", "_part", "_before", "_block", "_stream", "_cell", "_rows", "_n", "_print", "_release", "_place", "_step0", "_all"]


@pytest.fixture(scope="module")
def crowded(spark):
    docs = spark.range(60).select(F.col("id").alias("doc_id"), F.concat(F.lit("text of its own, number "), F.col("id") * 7919).alias("text"),
                                  F.concat(F.lit("s"), F.col("id") % 3).alias("source"), F.lit("en").alias("lang"), F.lit(9).alias("n_chars"))
    return docs.select("*", *[F.lit(c).alias(c) for c in HELPERS])


def helpers_kept(df):
    return df.select(*HELPERS).distinct().collect() == [tuple(HELPERS)]


def test_columns_named_like_helpers_survive(crowded):
    mixed = mixing.mix_sources(crowded, mixing.tempered_weights(crowded), ["doc_id"])
    assert mixed.columns == [*crowded.columns, "mix"] and mixed.count() == 60 and helpers_kept(mixed)
    sharded = sharding.hilbert_shards(mixed, ["source", "n_chars"], ["doc_id"], 4)
    assert sharded.count() == 60 and helpers_kept(sharded)
    numbered = mixing.number_in_mixed_order(sharded, "shard", "slot")
    assert helpers_kept(numbered) and numbered.groupBy("shard").agg(F.max("slot").alias("m")).where("m <> 14").isEmpty()
    left = simhash.drop_near_duplicates(crowded.unionByName(crowded))
    assert left.columns == crowded.columns and helpers_kept(left)


def test_nothing_to_learn_from(crowded):
    docs = crowded.select("doc_id", "text", F.lit(None).cast("string").alias("lang"))
    labels = crowded.sparkSession.createDataFrame([], "doc_id long, quality int")
    assert docs.select(quality.quality(docs, quality.learn_quality(docs, labels))).distinct().collect() == [(0.5,)]
    assert docs.select(F.size(language.languages(docs, language.learn_languages(docs)))).distinct().collect() == [(0,)]


def test_pipeline_of_no_documents(spark, tmp_path):
    docs = "doc_id long, text string, lang string, source string, n_chars long"
    tables = {"documents": docs, "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
