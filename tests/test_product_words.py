"""Word lists for product texts, and times in a part of the input."""

from __future__ import annotations

from pyspark.sql import functions as F
from tillroll.functions import text
from tillroll.plans import pipelines


def test_a_part_without_valid_times_has_no_midnight(spark, odd_dir):
    bad = spark.read.parquet(f"{odd_dir}/receipt_lines.parquet").limit(5).withColumns(
        {"data_zakupu": F.lit("01.03.2025"), "godzina_zakupu": F.lit("junk")})
    assert {r.ts_local for r in pipelines.typed_lines(bad, any_valid_time=True).collect()} == {None}
    assert {r.ts_local.hour for r in pipelines.typed_lines(bad).collect()} == {0}
