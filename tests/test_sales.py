"""Wrong prices, the sales cube, threshold tuning, the product register and the unified history against brute force on made-up rows."""

import datetime as dt
import itertools
import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from tillroll.operators import audit, match
from tillroll.operators.cube import sales_cube
from tillroll.operators.prices import price_errors
from tillroll.operators.register import product_register
from tillroll.plans import pipelines, queries
from tillroll.sources.tables import read_table


def test_prices_far_from_the_usual_one(spark):
    prices = {"hot dog": [5, 5, 6, 500, 0, None], "KAWA": [7, 8], "gratis": [0, 0, 50], "sok": [1, 10], "": [1, 100], None: [1, 100]}
    rows = [("f", i, name if i % 2 else (name or "").title() or name, Decimal(p) if p is not None else None, Decimal(2) if p != 0 else None)
            for name, own in prices.items() for i, p in enumerate(own)]
    lines = spark.createDataFrame(rows, "source_file string, receipt_id long, product_line string, unit_price_gross decimal(14,4), qty decimal(12,3)")
    found = {(r.product_norm, float(r.unit_price_gross), float(r.usual_price), None if r.excess_value is None else float(r.excess_value))
             for r in price_errors(lines).collect()}
    assert found == {("hot dog", 500.0, 5.0, 990.0), ("hot dog", 0.0, 5.0, None)}
    pick = random.Random(3)
    many = [("f", i, f"p{i % 3}", Decimal(pick.randint(1, 9) * 10 ** pick.choice([0, 0, 0, 2])), Decimal(1)) for i in range(600)]
    usual = {p: statistics.median(r[3] for r in many if r[2] == p) for p in ("p0", "p1", "p2")}
    got = Counter(r.receipt_id for r in price_errors(spark.createDataFrame(many, lines.schema)).collect())
    assert got == Counter(r[1] for r in many if r[3] >= 10 * usual[r[2]] or 10 * r[3] <= usual[r[2]])
    assert price_errors(lines.limit(0)).count() == 0


def test_cube_equals_summing_every_subset(spark):
    pick = random.Random(4)
    rows = [(pick.choice(["a", None]), pick.choice([1, 2, None]), pick.choice([5, 6, None]), Decimal(pick.randint(1, 5)), pick.choice([Decimal(3), None]))
            for _ in range(200)]
    lines = spark.createDataFrame(rows, "x string, y int, basket_id long, qty decimal(12,3), line_value_gross decimal(27,7)")
    want = defaultdict(lambda: [0, set(), 0, 0])
    for row in rows:
        for kept in itertools.product((True, False), repeat=2):
            cell = want[(row[0] if kept[0] else None, row[1] if kept[1] else None, tuple(n for n, k in zip("xy", kept) if not k))]
            cell[0] += 1
            cell[1] |= {row[2]} - {None}
            cell[2] += row[3]
            cell[3] += row[4] or 0
    got = {(r.x, r.y, tuple(r.totalled)): [r["lines"], r.receipts, r.units, r.value] for r in sales_cube(lines, ["x", "y"]).collect()}
    assert got == {k: [n, len(b), u, v] for k, (n, b, u, v) in want.items()}
    assert sales_cube(lines.limit(0), ["x", "y"]).count() == 0


def test_thresholds_equal_mapping_with_each(spark):
    menu = spark.createDataFrame([(1, "Hot Dog", "Hot dog"), (2, "Napoje", "Kawa")], "menu_ord int, menu_category string, menu_item string")
    names = ["hot dog", "hot plate", "kajzerka hot dog", "kawka", "blue anvil", "kawa", "dog", "xyz", "ho d"]
    labelled = [(n, label) for i, n in enumerate(names) for label in ["yes"] * (i % 3) + ["no"] * (i % 2 + 1)]
    lines = spark.createDataFrame([(n,) for n in names], "product_line string")
    outcomes = match.threshold_outcomes(spark.createDataFrame(labelled, "product_norm string, manual_label string"),
                                        match.map_products(lines, menu, with_rule=True))
    rows = {r.threshold: r for r in outcomes.collect()}
    assert sorted(rows) == list(range(101))
    for threshold in (0, 30, 60, 70, 100):
        flagged = {r.product_norm for r in match.map_products(lines, menu, threshold).where("is_food_corner_auto").collect()}
        count = Counter((label, n in flagged) for n, label in labelled)
        r = rows[threshold]
        assert (r.true_yes, r.false_yes, r.false_no, r.true_no) == tuple(count[k] for k in (("yes", True), ("no", True), ("yes", False), ("no", False)))
    best = max(r.f1 for r in rows.values())
    assert [r.threshold for r in rows.values() if r.best] == [max(t for t, r in rows.items() if r.f1 == best)]


def test_register_follows_chains_of_keys(spark):
    rows = [("1", "a"), ("1", "b"), ("2", "b"), ("2", "b"), ("3", "c"), ("3", "d"), ("4", None), (None, "e"), (None, None), ("", "a"), ("e", None)]
    found = {(r.kind, r.key): (r["product"], r.product_keys) for r in product_register(spark.createDataFrame(rows, "ean_key string, name_key string")).collect()}
    assert found == {**dict.fromkeys([("ean", "1"), ("ean", "2"), ("name", "a"), ("name", "b")], ("b", 4)),
                     **dict.fromkeys([("ean", "3"), ("name", "c"), ("name", "d")], ("c", 3)),
                     ("ean", "4"): (None, 1), ("ean", "e"): (None, 1), ("name", "e"): ("e", 1)}


def test_history_holds_the_lines_of_each_source(spark, odd_dir):
    history = queries.unify_sales_history(spark, odd_dir)
    csv = history.where("source = 'csv'").select("receipt_id", "ts_local", "slot_id", "qty", "unit_price_gross", "line_value_gross")
    clean = pipelines.clean_receipts(*[read_table(spark, odd_dir, t) for t in ("receipt_lines", "menu_items", "slot_schedules")]).select(csv.columns)
    assert csv.exceptAll(clean).isEmpty() and csv.count() == clean.count()
    assert {r.source for r in history.select("source").distinct().collect()} == {"csv", "export", "workbook"}
    invoice = spark.createDataFrame([(1, "2025-10-26 00:00:00", "02:30", 59.0, "Kawa", 0.0005, 1.00005), (2, "2025-03-30 00:00:00", "02:30:00", None, " KAWA ", float("nan"), 2.0),
                                     (3, None, "10:00", None, "x", 1.0, 1.0)],
                                    "id_paragonu long, data_zakupu string, godzina_zakupu string, ean double, nazwa_produktu string, ilosc double, cena_jednostkowa_brutto double")
    raw = read_table(spark, odd_dir, "receipt_lines").limit(0)
    rows = {r.receipt_id: r for r in pipelines.sales_history(raw, invoice, invoice.limit(0), read_table(spark, odd_dir, "slot_schedules")).collect()}
    assert set(rows) == {1, 2} and rows[1].ts_local is None and rows[2].ts_local == dt.datetime(2025, 3, 30, 3)
    assert (rows[1].ean_key, rows[1].name_key, rows[1].qty, rows[1].unit_price_gross) == ("59", "kawa", Decimal("0.001"), Decimal("1.0001"))
    assert rows[2].qty is None and rows[2].line_value_gross is None


def test_cube_counts_receipts_of_one_subset_at_a_time(spark):
    lines = spark.createDataFrame([("a", 1, 7, 1, 2), ("a", 2, 7, 1, 3), ("b", None, 7, 2, 5), (None, 1, None, 4, 1)],
                                  "shop string, slot int, basket_id long, qty int, line_value_gross int")
    out = sales_cube(lines, ["shop", "slot"])
    assert "count(distinct" not in out._jdf.queryExecution().toString().lower()      # which would hold the receipts of all subsets at once
    got = {(r.shop, r.slot, *r.totalled): (r.lines, r.receipts, int(r.units), int(r.value)) for r in out.collect()}
    assert got[None, None, "shop", "slot"] == (4, 1, 8, 11) and got["a", None, "slot"] == (2, 1, 2, 5)
    assert got[None, 1, "shop"] == (2, 1, 5, 3) and got[None, 1] == (1, 0, 4, 1) and len(got) == 11


def test_repeated_lines_are_counted_without_joining_them(spark):
    lines = spark.createDataFrame([(1, "a", None), (1, "a", None), (1, None, "a"), (None, None, None), (None, None, None), (2, "", "a")],
                                  "receipt_id long, nazwa_produktu string, qty string").withColumn("cena_jednostkowa_brutto", F.lit("1"))
    out = audit.duplicate_report(lines)
    assert "join" not in out._jdf.queryExecution().toString().lower()
    assert out.first().asDict() == {"rows": 6, "unique_receipt_ids": 2, "exact_duplicate_lines": 2, "dup_within_receipt": 2}
