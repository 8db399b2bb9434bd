"""Named queries over a data folder of landed tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; it reads the whole tables it
needs and leaves the physical plan to Catalyst. They are thin compositions of the operators.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tillroll.functions import numbers, text
from tillroll.operators import (audit, basket_rules as rules, baskets as bk, clean, copurchase, cube, forecast, joins,
                                labels, learn_flags, match, prices, register, stats)
from tillroll.plans import jobs, pipelines
from tillroll.session import fresh_dir, store
from tillroll.sources import files
from tillroll.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipelines.clean_receipts(_t(spark, data_dir, "receipt_lines"), _t(spark, data_dir, "menu_items"),
                                    _t(spark, data_dir, "slot_schedules"))


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipelines.typed_lines(_t(spark, data_dir, "receipt_lines"), _t(spark, data_dir, "slot_schedules"))


def _legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipelines.legacy_lines(_t(spark, data_dir, "invoice_lines"), _t(spark, data_dir, "slot_schedules"))


def _legacy_fc(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipelines.legacy_fc_lines(_t(spark, data_dir, "invoice_lines"), _t(spark, data_dir, "menu_items"),
                                     _t(spark, data_dir, "slot_schedules"))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipelines.labelled_legacy_lines(_t(spark, data_dir, "invoice_lines"), _t(spark, data_dir, "label_map"),
                                           _t(spark, data_dir, "slot_schedules"))


def _product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null raw product lines with their normalised text."""
    return match.distinct_products(_t(spark, data_dir, "receipt_lines"), "linia_produktowa")


# ---- cleaning -------------------------------------------------------------------------------

def normalize_columns(spark, data_dir):
    """Raw receipt lines under clean column names."""
    return clean.normalize_columns(_t(spark, data_dir, "receipt_lines"))


def drop_unused_columns(spark, data_dir):
    """Raw receipt lines without the columns not used by profiling."""
    return clean.drop_unused_columns(_t(spark, data_dir, "receipt_lines"))


def cast_numbers(spark, data_dir):
    """Raw number texts next to their parsed decimals."""
    raw = _t(spark, data_dir, "receipt_lines")
    src = {"qty": "qty", "unit_price_gross": "cena_jednostkowa_brutto", "unit_price_net": "cena_jednostkowa_netto",
           "vat_rate": "stawka_vat", "discount": "rabat"}
    kept = raw.select(*[F.col(s).alias(f"{c}_raw") for c, s in src.items()])
    parsed = kept.select("*", *[F.col(f"{c}_raw").alias(c) for c in src])
    return clean.cast_numbers(parsed)


def normalize_ean(spark, data_dir):
    """Barcodes of both tables, raw and cleaned."""
    parts = []
    for name in ("receipt_lines", "invoice_lines"):
        df = _t(spark, data_dir, name)
        dtype = df.schema["ean"].dataType
        parts.append(df.select(F.lit(name).alias("source"),
                               numbers.ean_raw_text(F.col("ean"), dtype).alias("ean_raw"),
                               numbers.ean_text(F.col("ean"), dtype).alias("ean")))
    return parts[0].unionByName(parts[1])


def normalize_times(spark, data_dir):
    """Raw purchase times and their HH:mm:ss form."""
    raw = _t(spark, data_dir, "receipt_lines").select(F.col("godzina_zakupu").alias("time_raw"))
    return clean.normalize_times(raw, "time_raw", "time_clean")


def build_timestamp(spark, data_dir):
    """Warsaw wall-clock time and instant of every raw line."""
    raw = _t(spark, data_dir, "receipt_lines").select(F.col("data_zakupu").alias("date_raw"),
                                                      F.col("godzina_zakupu").alias("time_raw"))
    tz = clean.schedule_time_zone(_t(spark, data_dir, "slot_schedules"))
    return clean.build_timestamp(raw, tz, "date_raw", "time_raw")


def with_calendar(spark, data_dir):
    """Calendar fields of every line's local time."""
    ts = build_timestamp(spark, data_dir).select("ts_local")
    return clean.with_calendar(ts).select("ts_local", "date", "hhmm", "hour", "minute_of_day", "weekday", "hour_frac")


def assign_slots(spark, data_dir):
    """Main day-part slot of every line."""
    ranges = clean.slot_ranges(_t(spark, data_dir, "slot_schedules"), "main")
    return clean.assign_slots(build_timestamp(spark, data_dir).select("ts_local"), ranges)


def assign_hour_slots(spark, data_dir):
    """Legacy hour slot of every workbook line."""
    inv = _t(spark, data_dir, "invoice_lines")
    lines = inv.select("id_paragonu", clean.legacy_timestamp(F.col("data_zakupu"), F.col("godzina_zakupu")).alias("ts"))
    return clean.assign_hour_slots(lines, clean.slot_ranges(_t(spark, data_dir, "slot_schedules"), "legacy"))


def with_line_value(spark, data_dir):
    """Line values of receipt lines, then of workbook lines (with the legacy net-price fallback)."""
    main = clean.with_line_value(clean.cast_numbers(clean.normalize_columns(_t(spark, data_dir, "receipt_lines"))))
    inv = _t(spark, data_dir, "invoice_lines").select(
        F.col("ilosc").alias("qty"), F.col("cena_jednostkowa_brutto").alias("unit_price_gross"),
        F.col("cena_jednostkowa_netto").alias("unit_price_net"))
    inv = clean.with_line_value(clean.cast_numbers(inv), net_fallback=True)
    has_gross = F.coalesce(inv.where(F.col("unit_price_gross").isNotNull()).select(F.lit(True)).limit(1).scalar(),
                           F.lit(False))
    cols = ["qty", "unit_price_gross", "line_value_gross"]
    inv = inv.withColumn("unit_price_gross", F.when(has_gross, F.col("unit_price_gross")).otherwise(F.col("unit_price_net")))
    return (main.select(F.lit("receipt_lines").alias("source"), *cols)
            .unionByName(inv.select(F.lit("invoice_lines").alias("source"), *cols)))


def drop_incomplete_lines(spark, data_dir):
    """Workbook lines with receipt, date, time and product present."""
    return clean.drop_incomplete_lines(_t(spark, data_dir, "invoice_lines")).select(
        "id_paragonu", "data_zakupu", "godzina_zakupu", "nazwa_produktu", "ilosc", "cena_jednostkowa_brutto")


def exclude_non_products(spark, data_dir):
    """Raw lines without packaging and other non-product lines."""
    raw = _t(spark, data_dir, "receipt_lines")
    return clean.exclude_non_products(raw, "linia_produktowa").select(
        "receipt_id", "linia_produktowa", "nazwa_produktu", "qty", "cena_jednostkowa_brutto")


def split_by_flag(spark, data_dir):
    """Clean lines tagged 'fc' or 'non_fc'; unknown flags in neither."""
    cols = ["basket_id", "product_line", "product_name", "line_value_gross"]
    fc, other = clean.split_by_flag(store(_facts(spark, data_dir).select("is_food_corner_auto", *cols), "flagged-lines"))
    return (fc.select(F.lit("fc").alias("side"), *cols)
            .unionByName(other.select(F.lit("non_fc").alias("side"), *cols)))


def exclude_slots(spark, data_dir):
    """Clean lines outside the outlier slot."""
    return clean.exclude_slots(_facts(spark, data_dir)).select(
        "basket_id", "slot_id", "slot_label", "product_line", "line_value_gross")


# ---- text -----------------------------------------------------------------------------------

def normalize_text(spark, data_dir):
    """Normalised text of every distinct product line."""
    return _product_lines(spark, data_dir)


def repair_mojibake(spark, data_dir):
    """Repaired text of every distinct product name of both tables."""
    names = (_t(spark, data_dir, "receipt_lines").select(F.col("nazwa_produktu").alias("name_raw"))
             .unionByName(_t(spark, data_dir, "invoice_lines").select(F.col("nazwa_produktu").alias("name_raw")))
             .where(F.col("name_raw").isNotNull()).distinct())
    return names.withColumn("name_fixed", text.repair_mojibake(F.col("name_raw")))


def with_name_key(spark, data_dir):
    """Name join key of every distinct workbook and label-map product text."""
    names = (_t(spark, data_dir, "invoice_lines").select(F.col("nazwa_produktu").alias("name_raw"))
             .unionByName(_t(spark, data_dir, "label_map").select(F.col("product").alias("name_raw")))
             .where(F.col("name_raw").isNotNull()).distinct())
    return names.withColumn("name_key", text.name_key(F.col("name_raw")))


def fold_text(spark, data_dir):
    """Legacy fold of every distinct workbook product name, null included."""
    names = _t(spark, data_dir, "invoice_lines").select(F.col("nazwa_produktu").alias("name_raw")).distinct()
    return names.withColumn("name_fold", text.fold_text(F.col("name_raw")))


def tokenize_products(spark, data_dir):
    """Tokens of every distinct workbook product name, null included."""
    names = _t(spark, data_dir, "invoice_lines").select(F.col("nazwa_produktu").alias("name_raw")).distinct()
    return names.withColumn("tokens", text.tokens(F.col("name_raw")))


def normalize_labels(spark, data_dir):
    """Normalised yes/no and type labels of the manual label map."""
    return labels.normalize_labels(_t(spark, data_dir, "label_map")).select("map_ord", "label", "is_fc", "fc_type")


# ---- classification and matching -----------------------------------------------------------


def distinct_products(spark, data_dir):
    """Distinct product lines with normalised text: the input of the matcher."""
    return _product_lines(spark, data_dir)


def modal_product_line(spark, data_dir):
    """Most frequent normalised product line of every product name."""
    lines = clean.normalize_columns(_t(spark, data_dir, "receipt_lines"))
    return match.modal_product_line(lines, "product_name", "product_line")


def token_set_match(spark, data_dir):
    """Best menu item by token-set score for every distinct product line."""
    out = match.token_set_match(_product_lines(spark, data_dir), _t(spark, data_dir, "menu_items"))
    return out.select("product_raw", "product_norm", "best_match_item", "match_category", "score")


def map_products(spark, data_dir):
    """The main product mapping, written as a table and as one headed CSV file, and read back."""
    mapping = pipelines.product_mapping(_t(spark, data_dir, "receipt_lines"), _t(spark, data_dir, "menu_items"))
    return jobs.write_mapping(mapping, fresh_dir(spark, "mapping"), _run_date())


def product_catalog(spark, data_dir):
    """Legacy catalogue of (EAN, product) line counts."""
    return match.product_catalog(_legacy(spark, data_dir))


def hybrid_match(spark, data_dir):
    """Legacy catalogue matched to the menu by the hybrid score."""
    return pipelines.catalog_matches(_t(spark, data_dir, "invoice_lines"), _t(spark, data_dir, "menu_items"),
                                     _t(spark, data_dir, "slot_schedules"))


def load_menu(spark, data_dir):
    """The menu with its normalised text and tokens."""
    return match.prepare_menu(_t(spark, data_dir, "menu_items"))


def load_label_map(spark, data_dir):
    """The manual label map with its keys and normalised labels."""
    return joins.prepare_label_map(_t(spark, data_dir, "label_map"))


# ---- joins ----------------------------------------------------------------------------------

def attach_mapping(spark, data_dir):
    """Every raw line with its product mapping."""
    raw = _t(spark, data_dir, "receipt_lines")
    mapping = pipelines.product_mapping(raw, _t(spark, data_dir, "menu_items"))
    out = joins.attach_mapping(raw, mapping, "linia_produktowa")
    return out.select("receipt_id", "linia_produktowa", "product_norm", *joins.MAPPING_COLUMNS)


def attach_catalog_match(spark, data_dir):
    """Every complete workbook line with its catalogue match."""
    return _legacy_fc(spark, data_dir).select("id_paragonu", "ean", "product", "is_fc", "match_item", "score")


def attach_labels(spark, data_dir):
    """Every complete workbook line with its manual label."""
    return _labelled(spark, data_dir).select("id_paragonu", "ean_key", "name_key", "matched", "is_fc", "fc_type")


def lines_in_fc_baskets(spark, data_dir):
    """All lines of baskets holding FC."""
    return joins.lines_in_fc_baskets(_facts(spark, data_dir)).select(
        "basket_id", "product_line", "product_name", "qty", "line_value_gross", "is_food_corner_auto")


def basket_products(spark, data_dir):
    """Distinct (side, basket, product line) rows."""
    return joins.basket_products(_facts(spark, data_dir))


# ---- audit ----------------------------------------------------------------------------------

def profile_table(spark, data_dir):
    """Column profile of the raw line table."""
    return audit.profile_table(clean.normalize_columns(_t(spark, data_dir, "receipt_lines")))


def duplicate_report(spark, data_dir):
    """Rows, receipts, exact duplicates and repeated items."""
    return audit.duplicate_report(clean.drop_unused_columns(_t(spark, data_dir, "receipt_lines")))


def null_fractions(spark, data_dir):
    """Null share per column."""
    raw = _t(spark, data_dir, "receipt_lines")
    return audit.null_fractions(clean.normalize_columns(clean.drop_unused_columns(raw)))


def suspicious_lines(spark, data_dir):
    """Non-positive quantities and prices."""
    return audit.suspicious_lines(clean.cast_numbers(clean.normalize_columns(_t(spark, data_dir, "receipt_lines"))))


def timestamp_coverage(spark, data_dir):
    """Timestamp coverage and range."""
    return audit.timestamp_coverage(build_timestamp(spark, data_dir))


def top_values(spark, data_dir):
    """Most frequent product lines, payment methods and cashiers."""
    return audit.top_values(_t(spark, data_dir, "receipt_lines"), [
        ("linia_produktowa", "product_line"), ("metoda_platnosci", "payment_method"), ("kasjer", "cashier")])


def value_by_product_line(spark, data_dir):
    """Product lines with the highest summed value."""
    lines = clean.with_line_value(clean.cast_numbers(clean.normalize_columns(_t(spark, data_dir, "receipt_lines"))))
    return audit.value_by_product_line(lines)


def daily_totals(spark, data_dir):
    """Lines and value per local date."""
    return audit.daily_totals(_typed(spark, data_dir))


def quantile_outliers(spark, data_dir):
    """Lines above the exact 99.9th percentiles."""
    return audit.quantile_outliers(clean.cast_numbers(clean.normalize_columns(_t(spark, data_dir, "receipt_lines"))))


def approx_quantile_outliers(spark, data_dir):
    """Lines above approximate 99.9th percentiles."""
    lines = clean.cast_numbers(clean.normalize_columns(_t(spark, data_dir, "receipt_lines")))
    return audit.approx_quantile_outliers(lines)


def approx_receipts_per_day(spark, data_dir):
    """Approximate distinct receipts and exact lines per local date."""
    lines = _typed(spark, data_dir).where(F.col("ts_local").isNotNull())
    return lines.groupBy("date").agg(F.approx_count_distinct("receipt_id", 0.01).alias("receipts"),
                                     F.count(F.lit(1)).alias("lines"))


def approx_top_product_lines(spark, data_dir):
    """Product lines taking at least 1% of all lines."""
    raw = _t(spark, data_dir, "receipt_lines")
    n = raw.agg(F.count(F.lit(1))).scalar()
    counts = raw.where(F.col("linia_produktowa").isNotNull()).groupBy(
        F.col("linia_produktowa").alias("product_line")).agg(F.count(F.lit(1)).alias("lines"))
    return counts.where(F.col("lines") >= n * 0.01)


def mapping_coverage(spark, data_dir):
    """Mapping coverage and FC rate over all raw lines."""
    return audit.mapping_coverage(attach_mapping(spark, data_dir))


def unmapped_examples(spark, data_dir):
    """Product line and name pairs without a mapping."""
    raw = _t(spark, data_dir, "receipt_lines")
    mapping = pipelines.product_mapping(raw, _t(spark, data_dir, "menu_items"))
    return audit.unmapped_examples(joins.attach_mapping(raw, mapping, "linia_produktowa"))


def ingest_manifest(spark, data_dir):
    """Rows per landed source file."""
    return audit.ingest_manifest(_t(spark, data_dir, "receipt_lines"))


def label_diagnostics(spark, data_dir):
    """Manual label map diagnostics."""
    return audit.label_diagnostics(_labelled(spark, data_dir), _t(spark, data_dir, "label_map"))


def label_auto_agreement(spark, data_dir):
    """Manual label versus automatic catalogue match on labelled workbook lines."""
    inv, sched = _t(spark, data_dir, "invoice_lines"), _t(spark, data_dir, "slot_schedules")
    matched = pipelines.catalog_matches(inv, _t(spark, data_dir, "menu_items"), sched)
    lines = joins.attach_labels(pipelines.legacy_lines(inv, sched), _t(spark, data_dir, "label_map"))
    lines = lines.withColumnRenamed("is_fc", "manual")
    both = joins.attach_catalog_match(lines, matched).withColumnRenamed("is_fc", "auto")
    return (both.where(F.col("matched")).groupBy("manual", "auto")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("name_key").alias("products")))


def match_summary(spark, data_dir):
    """Catalogue counts per flag and the best matches."""
    return audit.match_summary(hybrid_match(spark, data_dir))


# ---- baskets --------------------------------------------------------------------------------

def baskets(spark, data_dir):
    """Per-receipt value, items, first time and FC presence."""
    return bk.baskets(_facts(spark, data_dir)).select("basket_id", "basket_value", "items", "first_ts", "has_fc")


def kpi_overview(spark, data_dir):
    """Headline basket KPIs."""
    return bk.kpi_overview(_facts(spark, data_dir))


def monthly_kpis(spark, data_dir):
    """Headline basket KPIs per month."""
    return bk.monthly_kpis(_facts(spark, data_dir))


def slot_kpis(spark, data_dir):
    """Per-slot basket KPIs."""
    return bk.slot_kpis(_facts(spark, data_dir)).select(
        "slot_id", "slot_label", "receipts", "avg_basket_value", "avg_items_per_receipt")


def minimum_slice(spark, data_dir):
    """Average basket value and items per day-part slot, straight from raw lines (no mapping)."""
    lines = _typed(spark, data_dir).withColumn("is_food_corner_auto", F.lit(None).cast("boolean"))
    return bk.slot_kpis(lines).select("slot_id", "receipts", "avg_basket_value", "avg_items_per_receipt")


def shop_slot_kpis(spark, data_dir):
    """Slot KPIs per shop, from raw lines (no mapping needed)."""
    return bk.shop_slot_kpis(_typed(spark, data_dir)).withColumnRenamed("sklep_id", "shop_id")


def fc_basket_share_by_slot(spark, data_dir):
    """Share of each slot's baskets holding FC."""
    return bk.fc_basket_share_by_slot(_facts(spark, data_dir))


def fc_weekday_slot_counts(spark, data_dir):
    """FC line counts by weekday and slot."""
    return bk.fc_weekday_slot_counts(_facts(spark, data_dir))


def fc_share_by_time_bin(spark, data_dir):
    """Share of baskets with FC per weekday and half-hour bin."""
    return bk.fc_share_by_time_bin(bk.baskets(_facts(spark, data_dir)))


def box_stats(spark, data_dir):
    """Box-plot statistics of receipt values."""
    return stats.box_stats(bk.baskets(_facts(spark, data_dir)), "basket_value")


def slot_kpis_legacy(spark, data_dir):
    """Legacy slot KPIs with and without the overnight slot."""
    return bk.legacy_slot_kpis(_legacy(spark, data_dir), receipt="id_paragonu")


def fc_slot_kpis(spark, data_dir):
    """Legacy slot KPIs over FC lines only."""
    return bk.legacy_slot_kpis(_legacy_fc(spark, data_dir).where(F.col("is_fc")), receipt="id_paragonu")


def fc_sales_by_slot(spark, data_dir):
    """FC sales per legacy slot."""
    return bk.fc_sales_by_slot(_legacy_fc(spark, data_dir), receipt="id_paragonu")


def fc_basket_type_mix(spark, data_dir):
    """Value per label type within labelled-FC receipts."""
    return bk.fc_basket_type_mix(_labelled(spark, data_dir), receipt="id_paragonu")


def fc_basket_mix(spark, data_dir):
    """FC versus other items within FC receipts."""
    return bk.fc_basket_mix(_legacy_fc(spark, data_dir), receipt="id_paragonu")


def fc_share_per_receipt(spark, data_dir):
    """Per-receipt FC value share."""
    return bk.fc_share_per_receipt(_legacy_fc(spark, data_dir), receipt="id_paragonu")


def fc_product_slot_share(spark, data_dir):
    """Slot shares of the top FC products."""
    return bk.fc_product_slot_share(_legacy_fc(spark, data_dir))


def histogram(spark, data_dir):
    """Histogram of FC shares over FC receipts."""
    shares = fc_share_per_receipt(spark, data_dir).where(F.col("only_fc"))
    return stats.histogram(shares, "fc_share", 20)


# ---- rankings and co-purchase ---------------------------------------------------------------


def family_companion_pairs(spark, data_dir):
    """Companion product lines of the top FC families."""
    return copurchase.family_companion_pairs(_facts(spark, data_dir))


def family_companion_matrix(spark, data_dir):
    """Top companions crossed with top families."""
    return copurchase.family_companion_matrix(_facts(spark, data_dir))


def top_companions(spark, data_dir):
    """Non-FC products most bought with FC."""
    return copurchase.top_companions(_facts(spark, data_dir))


def anchor_copurchases(spark, data_dir):
    """Companions of each top FC anchor product."""
    return copurchase.anchor_copurchases(_legacy_fc(spark, data_dir), receipt="id_paragonu")


def any_anchor_copurchases(spark, data_dir):
    """Products in the most receipts holding any anchor."""
    return copurchase.any_anchor_copurchases(_legacy_fc(spark, data_dir), receipt="id_paragonu")


# ---- files and whole jobs ----------------------------------------------------------------------

def _run_date() -> str:
    return datetime.date.today().isoformat()


def write_report(spark, data_dir):
    """Daily totals written as one headed CSV file and read back with their types."""
    report = daily_totals(spark, data_dir).orderBy("date")
    path, _ = files.write_report(report, fresh_dir(spark, "report") + "/daily_totals.csv")
    return files.read_report(spark, path, report.schema)


def write_and_read_clean(spark, data_dir):
    """The clean fact table written by local date (with a latest copy) and read back."""
    root, run = fresh_dir(spark, "clean-table"), _run_date()
    files.write_clean_table(_facts(spark, data_dir), root, run)
    return files.read_clean_table(spark, root, run).drop("ts_local", "purchase_date", "purchase_time")


def land_tables(spark, data_dir):
    """The landed menu; the raw lines are landed beside it under the declared schema."""
    menu, _ = files.land_tables(_t(spark, data_dir, "receipt_lines"), _t(spark, data_dir, "menu_items"),
                                fresh_dir(spark, "landed"))
    return menu


def clean_receipts_job(spark, data_dir):
    """The whole audit-and-clean job; returns the fact table as written."""
    return jobs.clean_receipts_job(_t(spark, data_dir, "receipt_lines"), _t(spark, data_dir, "menu_items"),
                                   _t(spark, data_dir, "slot_schedules"), fresh_dir(spark, "clean-job"), _run_date())


def core_report_job(spark, data_dir):
    """The clean job followed by the core report job; returns the report manifest."""
    root, run = fresh_dir(spark, "core-job"), _run_date()
    files.write_clean_table(_facts(spark, data_dir), root, run)
    return jobs.core_report_job(spark, root, run, root)


def legacy_report_job(spark, data_dir):
    """The legacy workbook report job; returns the report manifest."""
    return jobs.legacy_report_job(_t(spark, data_dir, "invoice_lines"), _t(spark, data_dir, "label_map"),
                                  _t(spark, data_dir, "menu_items"), _t(spark, data_dir, "slot_schedules"),
                                  fresh_dir(spark, "legacy-job"), _run_date())


def validate_receipts_job(spark, data_dir):
    """Receipt lines that fail a check, with the reasons; accepted and quarantined lines are written as tables."""
    return jobs.validate_receipts_job(_t(spark, data_dir, "receipt_lines"), fresh_dir(spark, "validated")).select(
        "source_file", "receipt_id", "data_zakupu", "godzina_zakupu", "linia_produktowa", "nazwa_produktu", "qty",
        "cena_jednostkowa_brutto", "reasons")


def correct_flags_job(spark, data_dir):
    """Every receipt line with its prepared-food flag corrected by the manual labels."""
    return jobs.correct_flags_job(_t(spark, data_dir, "receipt_lines"), _t(spark, data_dir, "menu_items"),
                                  _t(spark, data_dir, "label_map"), _t(spark, data_dir, "slot_schedules"),
                                  fresh_dir(spark, "corrected"))


def price_errors(spark, data_dir):
    """Receipt lines with a price ten times the usual one or a tenth of it, and how far they distort sales."""
    return prices.price_errors(clean.cast_numbers(clean.normalize_columns(_t(spark, data_dir, "receipt_lines"))))


def sales_cube(spark, data_dir):
    """Receipts, units and value by month, shop, part of the day and prepared food, with every subtotal."""
    lines = pipelines.clean_receipts(_t(spark, data_dir, "receipt_lines"), _t(spark, data_dir, "menu_items"),
                                     _t(spark, data_dir, "slot_schedules"), keep=["sklep_id"])
    named = lines.select("*", F.date_format("date", "yyyy-MM").alias("month"), F.col("sklep_id").alias("shop_id"),
                         F.col("is_food_corner_auto").alias("is_food_corner"))
    return cube.sales_cube(named, ["month", "shop_id", "slot_id", "is_food_corner"])


def tune_match_threshold(spark, data_dir):
    """Agreement of the menu match with manual labels at every threshold, to choose one by."""
    raw, menu = _t(spark, data_dir, "receipt_lines"), _t(spark, data_dir, "menu_items")
    lines = joins.with_manual_label(clean.normalize_columns(raw), _t(spark, data_dir, "label_map"), raw.schema["ean"].dataType)
    labelled = lines.where(F.col("manual_label").isin("yes", "no")).select("manual_label", text.normalize_text(F.col("product_line")).alias("product_norm"))
    mapping = store(match.map_products(clean.normalize_columns(raw), menu, with_rule=True))
    return match.threshold_outcomes(labelled.where("product_norm <> ''"), mapping)


def product_register(spark, data_dir):
    """All barcodes and name spellings of each product under one name."""
    keys = []
    for table, name in (("receipt_lines", "nazwa_produktu"), ("invoice_lines", "nazwa_produktu"), ("label_map", "product")):
        df = _t(spark, data_dir, table)
        keys.append(df.select(numbers.ean_text(F.col("ean"), df.schema["ean"].dataType).alias("ean_key"), text.name_key(F.col(name)).alias("name_key")))
    return register.product_register(keys[0].unionByName(keys[1]).unionByName(keys[2]))


def unify_sales_history(spark, data_dir):
    """The receipt lines of CSV exports, the older line export and spreadsheet workbooks in one typed table."""
    return jobs.unify_sales_job(_t(spark, data_dir, "receipt_lines"), _t(spark, data_dir, "invoice_lines"), _t(spark, data_dir, "workbook_files"),
                                _t(spark, data_dir, "slot_schedules"), fresh_dir(spark, "sales-history"))


# ---- learning and forecasts -----------------------------------------------------------------------

def fc_demand_forecast(spark, data_dir):
    """Prepared-food units per slot: the last four weeks with a test forecast, and the next four weeks."""
    slots = [r[0] for r in _t(spark, data_dir, "slot_schedules").where("schedule = 'main'").select("slot_id").distinct().orderBy("slot_id").collect()]
    return forecast.demand_forecast(store(forecast.daily_units(_facts(spark, data_dir))), slots)


def learn_product_flags(spark, data_dir):
    """Every product name judged by a model of the manual labels; each fifth label is held out with its name."""
    labelled = labels.normalize_labels(_t(spark, data_dir, "label_map")).select(
        "map_ord", "label", text.name_key(F.col("product")).alias("name_key"))
    held_out = labelled.where(F.col("map_ord") % 5 == 0).select("name_key")
    names = (_t(spark, data_dir, "receipt_lines").select(text.name_key(F.col("nazwa_produktu")).alias("name_key"))
             .unionByName(labelled.select("name_key")).where(F.col("name_key").isNotNull()).distinct())
    return learn_flags.judge_names(names, labelled.join(held_out, "name_key", "left_anti"))


def basket_rules(spark, data_dir):
    """Association rules between the product lines of receipts."""
    lines = clean.exclude_non_products(_t(spark, data_dir, "receipt_lines"), "linia_produktowa")
    item = F.nullif(text.normalize_text(F.col("linia_produktowa")), F.lit(""))
    baskets = lines.where(F.col("receipt_id").isNotNull()).groupBy("receipt_id").agg(F.collect_set(item).alias("items"))
    return rules.basket_rules(baskets)


__all__ = [n for n, v in list(globals().items()) if callable(v) and not n.startswith("_")
           and getattr(v, "__module__", "") == __name__]
