"""URL filter: fixed rules first, then logistic regression on hashed n-grams of host and path."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import set_aside
from tillroll.session import stored_model

#: (site and path, verdict). A rule holds for the site and its subdomains where the path starts with the rule's.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
GRAM = 4             #: characters of an n-gram
FEATURES = 1 << 12   #: hashed n-grams
SAMPLE = 5000        #: labelled URLs that the model learns from, at most


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, ASCII letters in lower case; else empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host up to a question mark or hash; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: str, path: str, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        site, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{site}") & F.col(path).startswith(slash + start)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def _grams(host: str, path: str) -> Column:
    """All n-grams of host and path as one text with marked ends; a short text is one n-gram."""
    line = F.concat(F.lit(" "), host, path, F.lit(" "))
    last = F.greatest(F.length(line) - GRAM + 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(line, i, F.lit(GRAM)))


def learn_urls(labelled: DataFrame) -> PipelineModel:
    """Model from rows (host, path, allowed 0 or 1). The table must be small; it is read in each step of the fit."""
    return stored_model(labelled.sparkSession, Pipeline(stages=[
        HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True),
        LogisticRegression(featuresCol="_features", labelCol="allowed", probabilityCol="_chances", rawPredictionCol="_raw",
                           predictionCol="_prediction", regParam=0.01, maxIter=50),
    ]).fit(labelled.select(_grams("host", "path").alias("_grams"), F.col("allowed").cast("double").alias("allowed"))))


def examples(urls: DataFrame, url: str = "url", sample: int = SAMPLE) -> DataFrame:
    """Small labelled table: URLs that a rule decides, drawn by a hash, and the rules themselves so that none is absent."""
    own = urls.sparkSession.range(1).select(F.explode(F.array(*[F.lit(f"http://{rule}") for rule, _ in RULES])).alias("url"))
    known = (urls.select(F.col(url).alias("url")).select(host_of("url").alias("host"), path_of("url").alias("path")).distinct()
             .withColumn("ruled", rule_for("host", "path")).where("ruled is not null").orderBy(F.xxhash64("host", "path")).limit(sample))
    return known.unionByName(own.select(host_of("url").alias("host"), path_of("url").alias("path")).withColumn(
        "ruled", rule_for("host", "path"))).select("host", "path", (F.col("ruled.verdict") == "allow").cast("int").alias("allowed"))


def judge_urls(urls: DataFrame, model: PipelineModel, url: str = "url") -> DataFrame:
    """``urls`` with host, path, rule, verdict (allow or block) and score, the model's chance that the URL is fine.

    The longest rule that fits decides; where none does, the model blocks scores under one half. A null or malformed URL
    has an empty host and path and is judged like any other. Columns named like the new ones are replaced.
    """
    kept, back = set_aside(urls.drop("host", "path", "rule", "verdict", "score"), "_grams", "_features", "_chances", "_raw", "_prediction")
    parts = kept.withColumns({"host": host_of(url), "path": path_of(url)})
    scored = model.transform(parts.withColumn("_grams", _grams("host", "path")))
    score, rule = vector_to_array("_chances")[1], rule_for("host", "path")
    return scored.select(*kept.columns, "host", "path", rule["rule"].alias("rule"), F.coalesce(
        rule["verdict"], F.when(score >= 0.5, "allow").otherwise("block")).alias("verdict"), score.alias("score")).withColumnsRenamed(back)
