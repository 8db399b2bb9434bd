"""Column cleaning and line-level projections: DataFrame -> DataFrame, all narrow (no shuffle)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import presets, schemas
from tillroll.functions import numbers, text, times

SlotRange = tuple[int, str, str, str]


def normalize_columns(df: DataFrame, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Trim and lower every header, then rename through the alias table; others pass through.

    Two headers landing on one name raise.
    """
    table = presets.HEADER_ALIASES if aliases is None else aliases
    names = []
    for c in df.columns:
        key = c.strip().lower()
        names.append(table.get(key, key))
    seen = set()
    for n in names:
        if n in seen:
            raise ValueError(f"two headers map to the column {n!r}")
        seen.add(n)
    return df.toDF(*names)


def drop_unused_columns(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Drop the listed raw columns that are present; the rest keep names, order and values."""
    drop = presets.UNUSED_RAW_COLUMNS if names is None else names
    return df.drop(*[c for c in drop if c in df.columns])


NUMBER_TYPES = {
    "qty": schemas.QTY,
    "unit_price_gross": schemas.PRICE,
    "unit_price_net": schemas.PRICE,
    "vat_rate": schemas.PRICE,
    "discount": schemas.PRICE,
}


def cast_numbers(df: DataFrame, types: Mapping[str, T.DecimalType] | None = None) -> DataFrame:
    """Parse locale number texts (white space removed, comma as dot) to decimals, null if not a number.

    Columns that are already numeric are cast to the same decimal types.
    """
    wanted = NUMBER_TYPES if types is None else types
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = {name: numbers.to_decimal(F.col(name), dtype, fields[name])
            for name, dtype in wanted.items() if name in fields}
    return df.withColumns(cols) if cols else df


def normalize_ean(df: DataFrame, col: str = "ean", out: str | None = None) -> DataFrame:
    """Barcode as digit text: no float tail, no white space, nulls kept null."""
    if col not in df.columns:
        return df
    dtype = df.schema[col].dataType
    return df.withColumn(out or col, numbers.ean_text(F.col(col), dtype))


def normalize_times(df: DataFrame, col: str = "purchase_time", out: str = "time_clean") -> DataFrame:
    """Raw time texts, compact digit forms included, to 'HH:mm:ss' or null."""
    return times.with_clean_time(df, col, out)


def build_timestamp(df: DataFrame, tz: str = presets.MAIN_TIME_ZONE, date_col: str = "purchase_date",
                    time_col: str = "purchase_time", any_valid_time: bool | None = None) -> DataFrame:
    """Add ``ts_local`` (wall clock in ``tz``) and ``ts`` (the instant).

    Dates are tried per row in four day-first or ISO forms. If no row of the whole input has a
    valid time, midnight is used for every row; otherwise a bad time gives null. Spring-gap times
    move to the end of the gap, autumn repeated-hour times give null. ``any_valid_time`` says whether
    the input that ``df`` is a part of has a valid time; without it ``df`` is taken as the whole.
    """
    time_clean = times.clean_time(F.col(time_col))
    if any_valid_time is None:
        # one short job that stops at the first valid time; the flag is then a constant of the plan
        any_valid_time = bool(df.where(time_clean.isNotNull()).select(F.lit(1)).limit(1).collect())
    hhmmss = time_clean if any_valid_time else F.lit("00:00:00")
    naive = times.local_timestamp(times.parse_day_first_date(F.col(date_col)), hhmmss)
    out = times.with_resolved_time(df.withColumn("_naive_ts", naive), "_naive_ts", tz)
    return out.drop("_naive_ts")


def with_calendar(df: DataFrame, col: str = "ts_local") -> DataFrame:
    """Local date, 'HH:mm', hour, minute of day, English weekday and fractional hour; seconds ignored."""
    ts = F.col(col)
    return df.withColumns({
        "date": ts.cast("date"),
        "hhmm": F.format_string("%02d:%02d", F.hour(ts), F.minute(ts)),
        "hour": F.hour(ts),
        "minute_of_day": times.minute_of_day(ts),
        "weekday": times.weekday_name(ts.cast("date")),
        "hour_frac": F.hour(ts) + F.minute(ts) / F.lit(60.0),
    }).withColumn("hhmm", F.when(ts.isNotNull(), F.col("hhmm")))


def slot_ranges(schedules: DataFrame, schedule: str = "main") -> list[SlotRange]:
    """Ordered (slot_id, label, start, end) ranges of one schedule of a slot-schedule table.

    Ranges that are not the first for any minute of the day decide nothing and are left out, so there are never more than
    minutes in a day, however long the schedule is.
    """
    fields = ["range_ord", "slot_id", "label", "start_time", "end_time"]
    start, end = times.minutes_of_clock(F.col("start_time")), times.minutes_of_clock(F.col("end_time"))
    ranges = schedules.where((F.col("schedule") == schedule) & (start < end)).select(
        F.struct(*fields).alias("range"), F.explode(F.sequence(start, end - 1)).alias("minute"))
    first = ranges.groupBy("minute").agg(F.min("range").alias("range")).select("range.*").distinct()
    return [tuple(r)[1:] for r in first.orderBy(*fields).collect()]


def schedule_time_zone(schedules: DataFrame, schedule: str = "main",
                       default: str = presets.MAIN_TIME_ZONE) -> str:
    """Time zone of a schedule, or the default where it names none."""
    return schedules.where(F.col("schedule") == schedule).agg(F.min("time_zone")).first()[0] or default


def minute_slots(spark, ranges: Sequence[SlotRange]) -> DataFrame:
    """Minute-of-day dimension (1440 rows): each minute's slot id and label, or null.

    Built on the driver from the ordered ranges, so the first matching range wins. It is a
    local table, so filters on its slot columns never turn into predicates on the fact side.
    """
    bounds = [(sid, label, times.clock_minutes(a), times.clock_minutes(b)) for sid, label, a, b in ranges]
    rows = []
    for minute in range(24 * 60):
        hit = next(((sid, label) for sid, label, a, b in bounds if a <= minute < b), (None, None))
        rows.append((minute, None if hit[0] is None else int(hit[0]), hit[1]))
    schema = T.StructType([T.StructField("_minute", T.IntegerType(), False),
                           T.StructField("slot_id", T.IntegerType(), True),
                           T.StructField("_label", T.StringType(), True)])
    return spark.createDataFrame(rows, schema)


def _slot_lookup(df: DataFrame, minute: Column, ranges: Sequence[SlotRange], label_out: str) -> DataFrame:
    # the dimension has exactly 1440 rows, so broadcasting it is always safe
    # A missing time looks up -1, which is in no range; the key is then never null, so the
    # optimizer infers no not-null filter that would copy the timestamp parse below the join.
    # Minutes known to be distinct let a query that uses no slot drop the lookup.
    dim = F.broadcast(minute_slots(df.sparkSession, ranges).dropDuplicates(["_minute"]).withColumnRenamed("_label", label_out))
    return df.withColumn("_minute", F.coalesce(minute, F.lit(-1))).join(dim, "_minute", "left").drop("_minute")


def assign_slots(df: DataFrame, ranges: Sequence[SlotRange] | None = None, col: str = "ts_local") -> DataFrame:
    """Day-part slot of each line: start <= minute of day < end, first range wins, else null.

    A broadcast lookup in the minute-of-day dimension, so the timestamp is read once per line.
    """
    return _slot_lookup(df, times.minute_of_day(F.col(col)), presets.MAIN_SLOTS if ranges is None else ranges, "slot_label")


def legacy_timestamp(date_col: Column, time_col: Column) -> Column:
    """Naive timestamp from the date part of 'yyyy-mm-dd 00:00:00' text and 'HH:mm[:ss]' text."""
    d = F.try_to_date(F.substring(text.trim_all(date_col), 1, 10), "yyyy-MM-dd")
    pattern = r"^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?$"
    t = text.trim_all(time_col)
    ok = t.rlike(pattern)
    h = F.regexp_extract(t, pattern, 1).try_cast("int")
    m = F.regexp_extract(t, pattern, 2).try_cast("int")
    s = F.coalesce(F.regexp_extract(t, pattern, 3).try_cast("int"), F.lit(0))
    valid = ok & d.isNotNull() & (h <= 23) & (m <= 59) & (s <= 59)
    return F.when(valid, F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), h, m,
                                              s.cast("decimal(8,6)")))


def assign_hour_slots(df: DataFrame, ranges: Sequence[SlotRange], col: str = "ts") -> DataFrame:
    """Legacy hour-based slot: the hour's first minute looked up in the ordered ranges."""
    return _slot_lookup(df, F.hour(F.col(col)) * 60, ranges, "slot")


def with_line_value(df: DataFrame, net_fallback: bool = False, qty: str = "qty",
                    gross: str = "unit_price_gross", net: str = "unit_price_net",
                    out: str = "line_value_gross") -> DataFrame:
    """Line value = quantity x gross unit price; discount never applied.

    With ``net_fallback`` the net price replaces the gross price for every row when the gross
    column is absent or wholly null (checked with a one-row probe that stops at the first hit).
    """
    q = F.col(qty).cast(schemas.QTY)
    if gross in df.columns:
        g = F.col(gross).cast(schemas.PRICE)
    else:
        g = F.lit(None).cast(schemas.PRICE)
    if net_fallback:
        n = F.col(net).cast(schemas.PRICE) if net in df.columns else F.lit(None).cast(schemas.PRICE)
        if gross in df.columns:
            has_gross = F.coalesce(
                df.where(F.col(gross).isNotNull()).select(F.lit(True)).limit(1).scalar(), F.lit(False))
            g = F.when(has_gross, g).otherwise(n)
        else:
            g = n
    return df.withColumn(out, (q * g).cast(schemas.LINE_VALUE))


def drop_incomplete_lines(df: DataFrame, required: Sequence[str] = (
        "id_paragonu", "data_zakupu", "godzina_zakupu", "nazwa_produktu")) -> DataFrame:
    """Remove lines lacking any of the required fields (empty text counts as present)."""
    return df.dropna(subset=list(required))


def is_non_product(c: Column, words: Sequence[str] | None = None) -> Column:
    """True when the lower-cased text contains a packaging word; null text is false."""
    listed = presets.NON_PRODUCT_WORDS if words is None else words
    if not listed:
        return F.lit(False)
    # one search for all words, so that a text is lower-cased once
    return F.coalesce(F.lower(c).rlike("|".join(rf"\Q{w.lower()}\E" for w in listed)), F.lit(False))


def exclude_non_products(df: DataFrame, col: str = "product_line", words: Sequence[str] | None = None) -> DataFrame:
    """Drop packaging and other non-product lines; lines with a null name stay."""
    return df.where(~is_non_product(F.col(col), words))


def split_by_flag(df: DataFrame, flag: str = "is_food_corner_auto") -> tuple[DataFrame, DataFrame]:
    """(flag-true lines, flag-false lines); lines with a null flag are in neither."""
    return df.where(F.col(flag)), df.where(~F.col(flag))


def exclude_slots(df: DataFrame, labels: Sequence[str] | None = None, col: str = "slot_label") -> DataFrame:
    """Remove lines of the listed slots; lines without a slot stay."""
    listed = presets.OUTLIER_SLOT_LABELS if labels is None else list(labels)
    return df.where(F.col(col).isNull() | ~F.col(col).isin(listed))
