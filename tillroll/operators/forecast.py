"""Daily demand per part of the day: history, forecast and a test of the forecast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Days of plain average that a weekday's own average is blended with, so that weekdays differ only
# where a long history shows it.
WEEKDAY_PRIOR = 100


def daily_units(lines: DataFrame, flag: str = "is_food_corner_auto") -> DataFrame:
    """Units of flagged lines per local date and slot (null quantities count 0)."""
    return (lines.where(F.col(flag) & F.col("date").isNotNull() & F.col("slot_id").isNotNull())
            .groupBy("date", "slot_id")
            .agg(F.coalesce(F.sum("qty"), F.lit(0)).cast("decimal(22,3)").alias("units")))


def _calendar(first: Column, last: Column, slots: Sequence[int]) -> tuple[Column, Column]:
    return (F.explode(F.sequence(first, last)).alias("date"),
            F.array(*[F.lit(s).cast("int") for s in slots]).alias("slots"))


def _expected(history: DataFrame, bounds: DataFrame, until: str, slots: Sequence[int]) -> DataFrame:
    """Expected units per slot and weekday from the days before ``until``; days without sales count 0."""
    days = (bounds.where(F.col("first") < F.col(until)).select(*_calendar(F.col("first"), F.date_sub(until, 1), slots))
            .select("date", F.explode("slots").alias("slot_id")))
    units = F.coalesce(F.col("units").cast("double"), F.lit(0.0))
    by_weekday = (days.join(history, ["date", "slot_id"], "left")
                  .groupBy("slot_id", F.dayofweek("date").alias("weekday"))
                  .agg(F.sum(units).alias("s"), F.count(F.lit(1)).alias("n")))
    overall = by_weekday.groupBy("slot_id").agg((F.sum("s") / F.sum("n")).alias("mean"))
    blend = (F.col("s") + WEEKDAY_PRIOR * F.col("mean")) / (F.col("n") + WEEKDAY_PRIOR)
    return by_weekday.join(overall, "slot_id").select("slot_id", "weekday", F.greatest(blend, F.lit(0.0)).alias("expected"))


def demand_forecast(history: DataFrame, slots: Sequence[int], days: int = 28) -> DataFrame:
    """Forecast units per slot for the ``days`` after the last day of ``history``, and test it on the last ``days``.

    The forecast of a slot on a weekday is that weekday's daily mean, blended with the slot's mean over all
    days. Test days are forecast only from what was sold before them and carry their actual units.
    Without any history there are no rows; a test without earlier history forecasts 0.
    """
    bounds = (history.agg(F.min("date").alias("first"), F.max("date").alias("last")).where(F.col("last").isNotNull())
              .select("first", "last", F.date_sub("last", days - 1).alias("test"), F.date_add("last", 1).alias("coming")))
    grid = (bounds.select(*_calendar(F.col("test"), F.date_add("last", days), slots), "coming")
            .select("date", F.explode("slots").alias("slot_id"), (F.col("date") >= F.col("coming")).alias("is_coming")))
    expected = (_expected(history, bounds, "test", slots).withColumn("is_coming", F.lit(False))
                .unionByName(_expected(history, bounds, "coming", slots).withColumn("is_coming", F.lit(True))))
    return (grid.withColumn("weekday", F.dayofweek("date")).join(expected, ["is_coming", "slot_id", "weekday"], "left")
            .join(history, ["date", "slot_id"], "left")
            .select("date", "slot_id",
                    F.when(~F.col("is_coming"), F.coalesce("units", F.lit(0))).cast("decimal(22,3)").alias("actual_units"),
                    F.coalesce("expected", F.lit(0.0)).alias("forecast_units")))
