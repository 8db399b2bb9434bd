"""Small operators with worked-out results on made-up rows, nulls and ties included."""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.functions import text
from tillroll.operators import audit, baskets, clean, joins, match


def column(spark, *values, name="c", kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {kind}")


def test_lines_are_kept_or_dropped(spark):
    lines = spark.createDataFrame([(1, "d", "t", "x"), (2, None, "t", "x"), (3, "d", "", "x"), (None, "d", "t", "x"), (4, "d", "t", None)],
                                  "id_paragonu int, data_zakupu string, godzina_zakupu string, nazwa_produktu string")
    assert [r[0] for r in clean.drop_incomplete_lines(lines).collect()] == [1, 3]
    flags = spark.createDataFrame([(1, True), (2, False), (3, None)], "id int, is_food_corner_auto boolean")
    assert [[r.id for r in side.collect()] for side in clean.split_by_flag(flags)] == [[1], [2]]
    slots = spark.createDataFrame([(1, "night"), (2, "day"), (3, None)], "id int, slot_label string")
    assert [r.id for r in clean.exclude_slots(slots, ["night"]).collect()] == [2, 3]


def test_calendar_and_hour_slots(spark):
    times = column(spark, dt.datetime(2025, 3, 1, 8, 45, 59), None, name="ts_local", kind="timestamp_ntz")
    first, none = clean.with_calendar(times).collect()
    assert tuple(first)[1:] == (dt.date(2025, 3, 1), "08:45", 8, 525, "Saturday", 8.75) and set(none) == {None}
    ranges = [(1, "late", "22:00", "24:00"), (1, "late", "00:00", "06:00"), (2, "day", "06:00", "22:00")]
    hours = column(spark, *[dt.datetime(2025, 3, 1, h, 59) for h in (5, 6, 21, 22)], None, name="ts", kind="timestamp_ntz")
    assert [r.slot for r in clean.assign_hour_slots(hours, ranges).orderBy(F.asc_nulls_last("ts")).collect()] == ["late", "day", "day", "late", None]


def test_repaired_texts_and_tokens(spark):
    damaged = "Żółta kawa łódzka".encode().decode("latin-1")
    rows = column(spark, damaged, "Kawa", None).select(text.repair_mojibake(F.col("c")), text.tokens(F.lit("Kawa  KAWA/latte, duża!"))).collect()
    assert [r[0] for r in rows] == ["Żółta kawa łódzka", "Kawa", None]
    assert rows[0][1][:2] == ["kawa", "kawa/latte"] and "duza" in rows[0][1]


def test_catalogue_and_most_frequent_line(spark):
    lines = spark.createDataFrame([("1", "A"), ("1", "A"), ("1", "B"), (None, "A"), ("2", None)], "ean string, product string")
    assert {tuple(r)[:3] for r in match.product_catalog(lines).collect()} == {("1", "A", 2), ("1", "B", 1)}
    named = spark.createDataFrame([("n", "X"), ("n", "x "), ("n", "A"), ("m", "B"), ("m", "A"), ("o", None), (None, "A")], "product_name string, product_line string")
    assert {(r.product_raw, r.product_line) for r in match.modal_product_line(named).collect()} == {("n", "x"), ("m", "a"), ("o", None)}


def test_menu_is_prepared(spark):
    menu = spark.createDataFrame([(2, "Zupy", "  Żurek "), (1, "Kawa", None)], "menu_ord int, menu_category string, menu_item string")
    rows = {r.menu_ord: r for r in match.prepare_menu(menu).collect()}
    assert rows[2].menu_item_norm == "zurek" and rows[2].menu_tokens == ["zurek"] and rows[2].fc_type is None and rows[1].menu_item_norm is None


def test_labels_by_barcode_and_name(spark):
    """The barcode alone hits more lines in the first table only."""
    labels = spark.createDataFrame([(1, "1", "A", "tak", "food"), (2, "1", "B", "nie", None), (3, None, "C", "tak", "bev"), (4, "1", "A", "nie", None)],
                                   "map_ord int, ean string, product string, is_food_corner string, type_food_or_bev_or_other string")
    lines = spark.createDataFrame([(1, "1", "b"), (2, "1", "z"), (3, None, "c"), (4, "9", "a")], "id int, ean_key string, name_key string")

    def labelled(rows):
        return {r.id: (r.matched, r.is_fc, r.fc_type) for r in joins.attach_labels(rows, labels).collect()}
    assert labelled(lines) == {1: (True, True, "food"), 2: (True, True, "food"), 3: (False, False, None), 4: (False, False, None)}
    assert labelled(lines.where("id <> 2")) == {1: (True, False, None), 3: (False, False, None), 4: (False, False, None)}
    named = joins.attach_labels(lines.where("id <> 2"), labels).select("*", F.lit(None).cast("timestamp").alias("ts"), F.col("id").alias("id_paragonu"))
    assert tuple(audit.label_diagnostics(named, labels).first()) == (4, 2, 1 / 3, 0, 0, None, None, 3)


def test_profile_and_coverage(spark):
    table = spark.createDataFrame([(1, None, 1), (2, None, 2)], "a int, b string, c long").toDF("a", "b", "a")
    rows = {(r.column, r.position): r for r in audit.profile_table(table, ["a", "z"]).collect()}
    assert set(rows) == {("a", 1), ("b", 2), ("a", 3), ("z", None)}
    assert rows["b", 2].nulls == 2 and rows["a", 1].repeated and rows["a", 1].required and rows["b", 2].rows == 2 and rows["z", None].nulls is None
    lines = spark.createDataFrame([(1, "a", 0.0, 1.0), (2, "b", 1.0, -1.0), (3, "c", None, 1.0), (4, "d", 1.0, 1.0)],
                                  "receipt_id int, product_line string, qty double, unit_price_gross double")
    assert [(r.total, r.receipt_id) for r in audit.suspicious_lines(lines, 1).collect()] == [(2, 1)]
    stamps = column(spark, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 3), None, None, name="ts", kind="timestamp")
    assert tuple(audit.timestamp_coverage(stamps).first()) == (0.5, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 3))


def test_match_summary_and_basket_types(spark):
    matched = spark.createDataFrame([("1", "a", 5, "A", 0.9, True), ("2", "b", 9, "A", 0.9, True), ("3", "c", 1, "", 0.2, False)],
                                    "ean string, product string, lines_count long, match_item string, score double, is_food_corner_auto boolean")
    rows = [(r.kind, r.is_food_corner_auto, r.entries, r.ean) for r in audit.match_summary(matched, k=1).collect()]
    assert sorted(rows, key=str) == [("count", False, 1, None), ("count", True, 2, None), ("top", True, None, "2")]
    lines = spark.createDataFrame([(1, "food", 6.0, True), (1, None, 2.0, False), (1, "bev", 2.0, True), (2, "other", 50.0, False)],
                                  "receipt_id int, fc_type string, line_value_gross double, is_fc boolean")
    mix = baskets.fc_basket_type_mix(lines).collect()
    assert sum(float(r[1]) for r in mix) == 10.0 and {round(float(r[2]), 3) for r in mix} == {0.6, 0.2}


def test_lines_are_read_once_to_find_fc_baskets(spark, capsys):
    lines = spark.createDataFrame([(1, True), (1, False), (2, False), (None, True), (3, None)], "basket_id long, is_food_corner_auto boolean")
    found = joins.lines_in_fc_baskets(lines)
    found.explain()
    assert capsys.readouterr().out.count("Scan ExistingRDD") == 1
    assert sorted(map(tuple, found.collect())) == [(1, False), (1, True)]
