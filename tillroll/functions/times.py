"""Time, date and time-zone expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt
import functools
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


#: Time texts of each accepted form; any other text matches the last branch, which has no groups
_TIME_FORMS = (r"(?Us)^\s*(?:([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?|([0-9]{2})([0-9]{2})([0-9]{2})"
               r"|([0-9]{1,2})([0-9]{2})|([0-9]{1,2}))\s*$|^.*$")
#: The fields of such a text behind two zeros each; minutes can't be missing
_PADDED_TIME = r"^0{0,2}([01][0-9]|2[0-3]):0{1,2}([0-5][0-9]):0{0,2}([0-5][0-9])$|^.*$"

#: Date texts of each accepted form, and any other text as above
_DATE_FORMS = (r"(?Us)^\s*(?:([0-9]{4})-([0-9]{2})-([0-9]{2})"
               r"|([0-9]{2})([./-])([0-9]{2})\5([0-9]{4}))\s*$|^.*$")

#: Times that are clean already, recognised by one search without any rewriting
_CLEAN_TIME = r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def clean_time(raw: Column) -> Column:
    """Raw purchase-time text -> 'HH:mm:ss' or null.

    After trimming, 1-2 digits are minutes past midnight, 3 digits HMM, 4 HHMM, 6 HHMMSS; other
    text must be H:m or H:m:s with one or two digits per field. Two rewrites do it all where a text isn't clean
    yet: this runs for every line, and long expressions make generated code that the JVM no longer compiles.
    """
    fields = F.regexp_replace(raw, _TIME_FORMS, "00$1$4$7:00$2$5$8$9:00$3$6")
    rewritten = F.nullif(F.regexp_replace(fields, _PADDED_TIME, "$1:$2:$3"), F.lit("::"))
    return F.when(raw.rlike(_CLEAN_TIME), raw).otherwise(rewritten)


def with_clean_time(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: the 'HH:mm:ss' form of the raw time text in ``col``, or null."""
    return df.withColumn(out, clean_time(F.col(col)))


def parse_day_first_date(raw: Column) -> Column:
    """Date text tried per row as dd.mm.yyyy, yyyy-mm-dd, dd/mm/yyyy, dd-mm-yyyy; else null."""
    return F.regexp_replace(raw, _DATE_FORMS, "$1$7-$2$6-$3$4").try_cast("date")


def local_timestamp(date: Column, hhmmss: Column) -> Column:
    """Zone-less timestamp from a date and an 'HH:mm:ss' text (both valid or null)."""
    return F.concat(date.cast("string"), F.lit(" "), hhmmss).try_cast("timestamp_ntz")


@functools.lru_cache(maxsize=16)
def transition_hours(tz: str, first_year: int = 1900, last_year: int = 2200) -> tuple[tuple[dt.datetime, str], ...]:
    """Local wall-clock hours of ``tz`` that are skipped ('gap') or repeated ('ambiguous').

    Read from the zone rules one day at a time: only days whose UTC offset changes are scanned
    hour by hour. About two hours a year, so the result is a few hundred rows.
    """
    zone = ZoneInfo(tz)
    out = []
    day = dt.datetime(first_year, 1, 1)
    stop = dt.datetime(last_year + 1, 1, 1)
    while day < stop:
        nxt = day + dt.timedelta(days=1)
        if day.replace(tzinfo=zone).utcoffset() != nxt.replace(tzinfo=zone).utcoffset():
            for h in range(-1, 25):
                wall = day + dt.timedelta(hours=h)
                early, late = wall.replace(tzinfo=zone, fold=0), wall.replace(tzinfo=zone, fold=1)
                if early.utcoffset() == late.utcoffset():
                    continue
                back = early.astimezone(dt.timezone.utc).astimezone(zone).replace(tzinfo=None)
                out.append((wall, "gap" if back != wall else "ambiguous"))
        day = nxt
    return tuple(sorted(set(out)))


def transition_dimension(spark: SparkSession, tz: str) -> DataFrame:
    """The skipped and repeated hours of ``tz`` as a small table (hour start, kind)."""
    schema = T.StructType([T.StructField("_tz_hour", T.TimestampNTZType(), False),
                           T.StructField("_tz_kind", T.StringType(), False)])
    return spark.createDataFrame(list(transition_hours(tz)), schema)


def with_resolved_time(df: DataFrame, naive: str, tz: str, local_out: str = "ts_local",
                       instant_out: str = "ts") -> DataFrame:
    """Wall-clock time in ``tz`` -> resolved wall-clock time and instant, as new columns.

    A time in a spring-forward gap moves to the end of the gap (the next whole hour); a time in
    an autumn repeated hour is ambiguous and gives null for both. The skipped and repeated hours
    come from a broadcast lookup of the zone's transition hours (a few hundred rows), so the
    naive time is parsed once per line. Filters on the resolved time stay above the lookup and
    never copy the parse into the scan. The hours are known to be distinct, so a query that uses
    no time drops the lookup and with it the parse.
    """
    hour_key = F.coalesce(F.date_trunc("hour", F.col(naive)).cast(T.TimestampNTZType()),
                          F.lit(dt.datetime(1, 1, 1)).cast(T.TimestampNTZType()))
    dim = F.broadcast(transition_dimension(df.sparkSession, tz).dropDuplicates(["_tz_hour"]))
    joined = df.withColumn("_tz_hour", hour_key).join(dim, "_tz_hour", "left")
    kind = F.col("_tz_kind")
    local = (F.when(kind == "gap", F.col("_tz_hour") + F.expr("INTERVAL 1 HOUR"))
             .when(kind == "ambiguous", F.lit(None).cast(T.TimestampNTZType()))
             .otherwise(F.col(naive)))
    out = joined.withColumn(local_out, local).drop("_tz_hour", "_tz_kind")
    ts = F.col(local_out)
    instant = F.make_timestamp(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.minute(ts), F.date_part(F.lit("SECOND"), ts), F.lit(tz))
    return out.withColumn(instant_out, instant)


def weekday_name(date: Column) -> Column:
    """Full English weekday name of a date; null for null, for which ``element_at`` would repeat the row before."""
    return F.get(F.array(*[F.lit(d) for d in _WEEKDAYS]), F.dayofweek(date) - 1)


def minute_of_day(ts_local: Column) -> Column:
    return F.hour(ts_local) * 60 + F.minute(ts_local)


def clock_minutes(hhmm: str) -> int:
    """'HH:MM' -> minutes after midnight; '24:00' is the end of the day."""
    h, m = hhmm.strip().split(":")
    return int(h) * 60 + int(m)


def minutes_of_clock(hhmm: Column) -> Column:
    """'HH:MM' -> minutes after midnight, as :func:`clock_minutes`; null for other texts."""
    parts = F.split(F.trim(hhmm), ":")
    return F.get(parts, F.lit(0)).try_cast("int") * 60 + F.get(parts, F.lit(1)).try_cast("int")
