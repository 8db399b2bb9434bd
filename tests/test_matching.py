"""Matching of products with the menu: worked-out scores, ties, nulls and long menus. Names are made up."""

import pytest

from tillroll.operators import joins, match

MENU = [(1, "Hot Dog", "Hot dog"), (2, "Kawa", "Kawa latte"), (3, "Kawa", "latte Kawa"), (4, "Zupy", "Barszcz dnia"), (5, "Zupy", None)]


@pytest.fixture(scope="module")
def menu(spark):
    return spark.createDataFrame(MENU, "menu_ord int, menu_category string, menu_item string")


@pytest.fixture(params=[4096, 2], ids=["one block", "blocks of two"])
def blocks(request, monkeypatch):
    monkeypatch.setattr(match, "MENU_BLOCK", request.param)


def products(spark, *names):
    return match.distinct_products(spark.createDataFrame([(n,) for n in names], "product_line string"))


def test_best_menu_item_by_token_set(spark, menu, blocks):
    found = match.token_set_match(products(spark, "HOT DOG mrożony", "latte kawa", "hot plate", "???", None, "barszcz"), menu)
    rows = {r.product_raw: (r.best_match_item, r.match_category, r.score) for r in found.collect()}
    assert rows["HOT DOG mrożony"] == ("Hot dog", "Hot Dog", 100) and rows["barszcz"] == ("Barszcz dnia", "Zupy", 100)
    assert rows["latte kawa"] == ("Kawa latte", "Kawa", 100)             # the first of two equal items
    assert rows["hot plate"] == ("Hot dog", "Hot Dog", 60)               # 'hot' of 'hot dog': 200 * 3 / (3 + 7)
    assert rows["???"][2] == 0 and len(rows) == 5


def test_mapping_joins_rules_scores_and_lines(spark, menu, blocks):
    lines = spark.createDataFrame([(1, "HOT DOG"), (2, "hot dog"), (3, "Kajzerka hot dog"), (4, "blue anvil"), (5, None), (6, "")],
                                  "receipt_id int, product_line string")
    mapping = match.map_products(lines, menu)
    rows = {r.product_raw: (r.score, r.is_food_corner_auto) for r in mapping.collect()}
    assert rows["HOT DOG"] == rows["hot dog"] == (100, True) and rows["Kajzerka hot dog"] == (100, False)
    assert rows["blue anvil"][1] is False and rows[""] == (0, False) and len(rows) == 5
    attached = joins.attach_mapping(lines, mapping, "product_line").orderBy("receipt_id").collect()
    assert [r.is_food_corner_auto for r in attached][:4] == [True, True, False, False] and len(attached) == 6


def test_lines_are_read_once_and_known_products_not_normalised_again(spark, menu, tmp_path, capsys):
    path = str(tmp_path / "lines")
    spark.createDataFrame([(1, "HOT DOG"), (2, "hot-dog"), (3, "Hot  dog"), (4, None), (5, "?")], "receipt_id int, product_line string").write.parquet(path)
    lines = spark.read.parquet(path)
    mapping = match.map_products(lines.where("receipt_id <> 3"), menu)
    assert not [f for f in mapping.inputFiles() if path in f]
    attached = joins.attach_mapping(lines, mapping, "product_line", null_empty_keys=True)
    assert {r.receipt_id: (r.product_norm, r.is_food_corner_auto) for r in attached.collect()} == {
        1: ("hot dog", True), 2: ("hot-dog", True), 3: ("hot dog", True), 4: (None, None), 5: (None, None)}   # 3 isn't in the mapping as written
    capsys.readouterr()
    attached.where("is_food_corner_auto").explain()
    scans = [line for line in capsys.readouterr().out.splitlines() if "FileScan" in line and "receipt_id" in line]
    assert scans and not any("regexp_replace" in line for line in scans)


def test_hybrid_scores_and_catalogue_lines(spark, menu, blocks):
    lines = spark.createDataFrame([("1", "Hot dog"), ("1", "Hot dog"), ("2", "Hot dog"), ("3", "Barszcz"), ("4", "Mydło"), ("5", "z"), (None, "Barszcz"), ("6", None)],
                                  "ean string, product string")
    matched = match.hybrid_match(match.product_catalog(lines), menu)
    rows = {(r.ean, r.product): r for r in matched.collect()}
    assert set(rows) == {("1", "Hot dog"), ("2", "Hot dog"), ("3", "Barszcz"), ("4", "Mydło"), ("5", "z")}
    assert rows["1", "Hot dog"].lines_count == 2 and rows["1", "Hot dog"].score == rows["2", "Hot dog"].score == pytest.approx(1.0)
    assert rows["3", "Barszcz"].score == pytest.approx(0.6 / 2 + 0.4 * 14 / 19) and rows["3", "Barszcz"].match_item == "Barszcz dnia"
    assert rows["4", "Mydło"].match_item == "" and rows["4", "Mydło"].score < 0.55 and not rows["4", "Mydło"].is_food_corner_auto
    attached = joins.attach_catalog_match(lines, matched)
    assert {(r.ean, r.product): r.is_fc for r in attached.collect()} == {
        ("1", "Hot dog"): True, ("2", "Hot dog"): True, ("3", "Barszcz"): True, ("4", "Mydło"): False, ("5", "z"): False,
        (None, "Barszcz"): False, ("6", None): False}


def test_empty_menu(spark, menu):
    assert [(r.best_match_item, r.score) for r in match.token_set_match(products(spark, "a", "b"), menu.limit(0)).collect()] == [(None, 0)] * 2
    assert match.hybrid_match(match.product_catalog(spark.createDataFrame([("1", "abc")], "ean string, product string")), menu.limit(0)).first().score == 0
