"""What the text operators share: batches of whole texts and the split of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Texts in one Arrow batch. Whole texts vary from nothing to megabytes, so batches are kept short.
BATCH_TEXTS = 500


def keep_batches_short(spark: SparkSession) -> None:
    """Bound the texts that a Python worker holds at once."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_TEXTS)


def held_out(key: str = "doc_id") -> Column:
    """True for the third of rows that no model may learn from."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def set_aside(df: DataFrame, *names: str) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with other names for columns called like an operator's own helpers, and how to name them back at the end."""
    clashing = {c: f"{c} of the caller" for c in df.columns if c.lower() in names}
    return df.withColumnsRenamed(clashing), {new: old for old, new in clashing.items()}
