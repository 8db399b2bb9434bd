"""Learn from manual labels which product names are prepared food."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import text
from tillroll.session import stored_model


def name_parts(name: Column) -> Column:
    """Words of a product name, and its runs of four characters, which also match inflected and cut words."""
    folded = F.concat(F.lit(" "), text.fold_text(name), F.lit(" "))
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(folded) - 3, F.lit(1))), lambda i: F.substring(folded, i, 4))
    return F.concat(text.tokens(name), runs)


def judge_names(names: DataFrame, labels: DataFrame, features: int = 1 << 14, penalty: float = 0.01) -> DataFrame:
    """Probability that each ``name_key`` is prepared food, from labelled names (``name_key``, ``label`` yes or no).

    Repeated and contradictory labels each count once. Without any label every probability is 0.
    """
    known = labels.where(F.col("name_key").isNotNull() & F.col("label").isin("yes", "no")).select(
        name_parts(F.col("name_key")).alias("parts"), (F.col("label") == "yes").cast("double").alias("y"))
    if known.isEmpty():
        judged = names.withColumn("probability", F.lit(0.0))
    else:
        model = stored_model(names.sparkSession, Pipeline(stages=[
            HashingTF(numFeatures=features, binary=True, inputCol="parts", outputCol="features"),
            LogisticRegression(labelCol="y", regParam=penalty, probabilityCol="p")]).fit(known))
        judged = (model.transform(names.withColumn("parts", name_parts(F.col("name_key"))))
                  .withColumn("probability", vector_to_array("p")[1]))
    return judged.select("name_key", (F.col("probability") >= 0.5).alias("is_fc"), "probability")
