"""Line checks, manual labels, association rules, forecasts, learned flags and workbooks."""

from __future__ import annotations

import io
import itertools
import zipfile

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tillroll.operators import joins, learn_flags, validate
from tillroll.operators.basket_rules import basket_rules
from tillroll.operators.forecast import demand_forecast
from tillroll.plans import queries
from tillroll.sources.tables import read_table


def test_each_line_is_accepted_or_quarantined_with_reasons(spark):
    names = ["receipt_id", "data_zakupu", "godzina_zakupu", "linia_produktowa", "nazwa_produktu", "qty", "cena_jednostkowa_brutto"]
    rows = [(1, "01.03.2025", "815", "KAWA", "Kawa", "0", "-1,5"),
            (None, "31.02.2025", "25:00", " ", "", "1 szt", None),
            (2, "2025-03-01", "8:15", None, "Kawa", "1", "2")]
    accepted, quarantined = validate.split_valid(spark.createDataFrame(rows, ", ".join(
        f"{n} {'long' if n == 'receipt_id' else 'string'}" for n in names)))
    assert [tuple(r) for r in accepted.collect()] == rows[:1]
    assert {r.receipt_id: r.reasons for r in quarantined.collect()} == {
        None: ["receipt_id", "purchase_date", "purchase_time", "product_line", "product_name", "qty", "unit_price_gross"],
        2: ["product_line"]}


def test_manual_labels_override_flags(spark):
    labels = spark.createDataFrame([
        ("1.0", "Kawa", None, 1), ("1", " KAWA ", "tak", 2), ("1", "Herbata", "TAK", 3), ("2", "Sok", "nie", 4), ("2", "Sok", "tak", 5),
        ("3", "Woda", "?", 6)],
        "ean string, product string, is_food_corner string, map_ord int").withColumn("type_food_or_bev_or_other", F.lit("food"))
    lines = spark.createDataFrame([
        (1, "1", "kawa", False), (2, "1", "inna", True), (3, "2", "SOK", True), (4, "3", "Woda", None), (5, None, "Sok", True),
        (6, "1", "Herbata", False), (6, "1", "Herbata", False)],
        "basket_id long, ean string, product_name string, is_food_corner_auto boolean").selectExpr(
        "*", "null date", "null slot_id", "null product_line", "null qty", "null line_value_gross")
    got = joins.override_flags(lines, labels, lines.schema["ean"].dataType)
    assert sorted((r.basket_id, r.manual_label, r.is_food_corner) for r in got.collect()) == [
        # the first label of barcode 1 is missing, so its lines without a label of their own keep the flag
        (1, None, False), (2, None, True), (3, "no", False), (4, "?", None), (5, None, True), (6, "yes", True), (6, "yes", True)]


def test_association_rules_equal_counting_every_set(spark):
    baskets = [set("abc"), set("abc"), set("ab"), set("bd"), set("acd"), set("e"), set("abcd"), set()]
    filled = [b for b in baskets if b]
    df = spark.createDataFrame([(sorted(b),) for b in baskets], "items array<string>")

    def held(items):
        return sum(set(items) <= b for b in filled)

    want = {}
    for size in range(2, 5):
        for items in itertools.combinations("abcde", size):
            if held(items) / len(filled) >= 2 / 7:
                for one in items:
                    rest = tuple(i for i in items if i != one)
                    confidence = held(items) / held(rest)
                    want[rest, one] = (held(items), round(confidence, 9), round(confidence / (held(one) / len(filled)), 9))
    got = {(tuple(r.antecedent), r.consequent): (r.baskets, round(r.confidence, 9), round(r.lift, 9))
           for r in basket_rules(df, 2 / 7).collect()}
    assert got == want and len(want) > 8
    assert basket_rules(df.limit(0)).count() == 0


def test_forecast_of_steady_sales(spark):
    days = spark.range(70).select(F.date_add(F.lit("2025-03-01").cast("date"), F.col("id").cast("int")).alias("date"),
                                  F.lit(1).alias("slot_id"), F.lit(6).cast("decimal(22,3)").alias("units"))
    got = demand_forecast(days, [1, 2]).collect()
    assert len(got) == 2 * 56 == len({(r.date, r.slot_id) for r in got})
    assert {(r.slot_id, r.actual_units is None, round(r.forecast_units, 6)) for r in got} == {
        (1, False, 6.0), (1, True, 6.0), (2, False, 0.0), (2, True, 0.0)}
    assert demand_forecast(days.limit(0), [1]).count() == 0
    assert {r.forecast_units for r in demand_forecast(days.limit(3), [1]).where("actual_units is not null").collect()} == {0.0}


def test_learned_flags_agree_with_held_out_labels(spark, small_dir):
    held_out = joins.prepare_label_map(read_table(spark, small_dir, "label_map")).where(
        "map_ord % 5 = 0 and label in ('yes', 'no') and name_key is not null")
    judged = queries.learn_product_flags(spark, small_dir)
    right = held_out.join(judged.withColumnRenamed("is_fc", "judged"), "name_key").agg(
        F.avg(F.expr("int(judged = (label = 'yes'))")), F.count("*")).first()
    assert right[1] == held_out.count() and right[0] >= 0.85


def _workbook(sheets):
    """A made-up workbook of inline texts and numbers: {sheet name: {row: {column letter: value}}}."""
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    link = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{link}"><sheets>' + "".join(
            f'<sheet name="{n}" r:id="r{i}"/>' for i, n in enumerate(sheets)) + "</sheets></workbook>")
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="urn:links">' + "".join(
            f'<Relationship Id="r{i}" Target="worksheets/s{i}.xml"/>' for i in range(len(sheets))) + "</Relationships>")
        for i, rows in enumerate(sheets.values()):
            book.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {main}><sheetData>" + "".join(
                f'<row r="{r}">' + "".join(
                    f'<c r="{c}{r}" t="inlineStr"><is><t>{v}</t></is></c>' if isinstance(v, str) else f'<c r="{c}{r}"><v>{v}</v></c>'
                    for c, v in cells.items()) + "</row>" for r, cells in rows.items()) + "</sheetData></worksheet>")
    return out.getvalue()


def test_names_are_judged_after_an_observed_query(spark):
    seen = Observation()
    spark.range(5).observe(seen, F.count("*").alias("n")).collect()
    labels = spark.createDataFrame([("hot dog", "yes"), ("zupa dnia", "yes"), ("mydlo", "no"), ("gazeta", "no")], "name_key string, label string")
    judged = learn_flags.judge_names(labels.select("name_key"), labels)
    assert {r.name_key: r.is_fc for r in judged.collect()} == {"hot dog": True, "zupa dnia": True, "mydlo": False, "gazeta": False}
