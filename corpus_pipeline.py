"""Turn raw documents into a training corpus: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is stored before the next stage reads it.
The stages before the mix return the columns of ``documents``; the mix adds each document's place, which the last stage uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.contamination import find_benchmark, is_contaminated
from tillroll.llm.mixing import mix_sources, number_in_mixed_order, tempered_weights
from tillroll.llm.quality import learn_quality, quality
from tillroll.llm.sharding import hilbert_shards
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.llm.text import held_out
from tillroll.session import fresh_dir
from tillroll.sources.tables import read_table

SHARDS = 24


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are mostly of low quality."""
    model = learn_quality(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return docs.where(quality(docs, model) >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=4, max_bits=4)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = find_benchmark(docs, read_table(spark, data_dir, "benchmark"), found="_found")
    return found.where(~is_contaminated("_found")).drop("_found")


def order_by_target_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the place of each document in an order that interleaves the sources by their target weights."""
    return mix_sources(docs, tempered_weights(docs), ["doc_id"])


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard of each document and its slot there. Shards hold all sources, and slots follow the order of the mix."""
    return number_in_mixed_order(hilbert_shards(docs, ["lang", "n_chars"], ["doc_id"], SHARDS), "shard", "slot")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mix", order_by_target_mix),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; what each leaves is stored in the shared folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
