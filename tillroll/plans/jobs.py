"""The three whole jobs: audit and clean, core reports, legacy workbook reports.

Each job takes its input tables and an output folder, writes its tables and report files there
and returns a manifest (report, rows, path). Reports are bounded aggregates written as one CSV
file each; the fact table and the product mapping are written as partitioned Parquet.
Intermediate results that feed several reports are stored once rather than recomputed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import presets, schemas
from tillroll.operators import (audit, baskets as bk, clean, copurchase, joins, rankings, stats, validate)
from tillroll.plans import pipelines
from tillroll.session import store
from tillroll.sources import files, workbooks

MANIFEST = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows", T.LongType()),
                         T.StructField("path", T.StringType())])


def _write_reports(spark: SparkSession, reports: dict[str, DataFrame], folder: str) -> list[tuple[str, int, str]]:
    out = []
    for name, df in reports.items():
        path, rows = files.write_report(df, f"{folder}/{name}.csv")
        out.append((name, rows, path))
    return out


def _write_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> list[tuple[str, int, str]]:
    """Results that grow with the data are written by many tasks, as Parquet."""
    out = []
    for name, df in tables.items():
        path = f"{folder}/{name}.parquet"
        df.write.parquet(path)
        out.append((name, spark.read.parquet(path).count(), path))
    return out


def _manifest(spark: SparkSession, rows: list[tuple[str, int, str]]) -> DataFrame:
    return spark.createDataFrame(rows, MANIFEST)


def write_mapping(mapping: DataFrame, out_root: str, run_date: str) -> DataFrame:
    """Write the product mapping as a table and as one headed CSV file; returns it as read back."""
    table = f"{out_root}/product_mapping_{run_date}_{uuid.uuid4().hex[:12]}"
    mapping.write.parquet(f"{table}.parquet")
    written = mapping.sparkSession.read.parquet(f"{table}.parquet")
    files.write_report(written, f"{table}.csv")
    return written


def clean_receipts_job(raw: DataFrame, menu: DataFrame, schedules: DataFrame, out_root: str,
                       run_date: str) -> DataFrame:
    """Raw landed lines -> audit reports, the product mapping and the clean fact table.

    Raises before any work when a required raw column is missing. The fact table is written
    partitioned by local date with a latest copy; the job returns it as read back.
    """
    spark = raw.sparkSession
    schemas.require_columns(raw, schemas.RAW_REQUIRED, "receipt lines", normalise=True)
    raw = files.typed_raw_lines(raw)
    named = clean.normalize_columns(raw)
    mapping = write_mapping(pipelines.product_mapping(raw, menu), out_root, run_date)
    files.write_clean_table(pipelines.clean_receipts(raw, menu, schedules, mapping=mapping), out_root, run_date)
    fact = files.read_clean_table(spark, out_root, run_date)
    # numbers and times are parsed once for all reports that use them
    typed = store(clean.cast_numbers(named.select("receipt_id", "product_line", "qty", "unit_price_gross")), "typed-lines")
    stamped = store(clean.build_timestamp(named.select("source_file", "purchase_date", "purchase_time"))
                    .select("source_file", "ts", "ts_local"), "stamped-lines")
    reports = {
        "profile_table": audit.profile_table(named),
        "duplicate_report": audit.duplicate_report(clean.drop_unused_columns(raw)),
        "null_fractions": audit.null_fractions(clean.normalize_columns(clean.drop_unused_columns(raw))),
        "suspicious_lines": audit.suspicious_lines(typed),
        "timestamp_coverage": audit.timestamp_coverage(stamped),
        "top_values": audit.top_values(raw, [("linia_produktowa", "product_line"),
                                             ("metoda_platnosci", "payment_method"), ("kasjer", "cashier")]),
        "value_by_product_line": audit.value_by_product_line(clean.with_line_value(typed)),
        "daily_totals": audit.daily_totals(fact),
        "quantile_outliers": audit.quantile_outliers(typed),
        "ingest_manifest": audit.ingest_manifest(raw),
        "late_rows_report": audit.late_rows_report(stamped),
        "mapping_coverage": audit.mapping_coverage(joins.attach_mapping(named, mapping, "product_line",
                                                                        null_empty_keys=True)),
        "unmapped_examples": audit.unmapped_examples(joins.attach_mapping(raw, mapping, "linia_produktowa")),
    }
    _write_reports(spark, reports, f"{out_root}/audit_{run_date}_{uuid.uuid4().hex[:12]}")
    return fact


def validate_receipts_job(raw: DataFrame, out_root: str) -> DataFrame:
    """Split landed receipt lines into a table of accepted lines and one of quarantined lines.

    Accepted lines are written unchanged, the others with the ``reasons`` why; returns the quarantine table.
    """
    accepted, quarantined = validate.split_valid(raw)
    run = uuid.uuid4().hex[:12]
    accepted.write.parquet(f"{out_root}/accepted_{run}")
    quarantined.write.parquet(f"{out_root}/quarantine_{run}")
    return raw.sparkSession.read.parquet(f"{out_root}/quarantine_{run}")


def correct_flags_job(raw: DataFrame, menu: DataFrame, label_map: DataFrame, schedules: DataFrame,
                      out_root: str) -> DataFrame:
    """Let manual labels override the automatic prepared-food flag of every receipt line.

    Writes the corrected lines by local date, and the list of products whose flag the labels changed.
    Returns the corrected lines as written.
    """
    spark = raw.sparkSession
    lines = pipelines.clean_receipts(raw, menu, schedules, keep=["ean"])
    corrected = joins.override_flags(lines, label_map, raw.schema["ean"].dataType)
    run = uuid.uuid4().hex[:12]
    corrected.hint("rebalance", "date").write.partitionBy("date").parquet(f"{out_root}/corrected_lines_{run}")
    written = spark.read.schema(corrected.schema).parquet(f"{out_root}/corrected_lines_{run}").select(*corrected.columns)
    changed = written.where(~F.col("is_food_corner").eqNullSafe(F.col("is_food_corner_auto")))
    (changed.groupBy("product_line", "product_name", "ean_key", "manual_label", "is_food_corner_auto", "is_food_corner")
     .agg(F.count(F.lit(1)).alias("lines")).write.parquet(f"{out_root}/changed_products_{run}"))
    return written


def core_report_job(spark: SparkSession, fact_root: str, run_date: str, out_root: str) -> DataFrame:
    """Read the written fact table and write the KPI, heatmap, ranking, co-purchase and
    day-profile reports; returns their manifest."""
    lines = files.read_clean_table(spark, fact_root, run_date)
    per_basket = store(bk.baskets(lines))
    reports = {
        "kpi_overview": bk.kpi_overview(lines),
        "monthly_kpis": bk.monthly_kpis(lines),
        "slot_kpis": bk.slot_kpis(lines),
        "fc_basket_share_by_slot": bk.fc_basket_share_by_slot(lines),
        "fc_weekday_slot_counts": bk.fc_weekday_slot_counts(lines),
        "fc_share_by_time_bin": bk.fc_share_by_time_bin(per_basket),
        "box_stats": stats.box_stats(per_basket, "basket_value"),
        "top_fc_lines": rankings.top_fc_lines(lines),
        "top_fc_families": rankings.top_fc_families(lines),
        "top_companions": copurchase.top_companions(lines),
        "family_companion_matrix": copurchase.family_companion_matrix(lines),
        "daily_totals": audit.daily_totals(lines),
    }
    return _manifest(spark, _write_reports(spark, reports, f"{out_root}/core_{run_date}"))


def legacy_report_job(invoice: DataFrame, label_map: DataFrame, menu: DataFrame, schedules: DataFrame,
                      out_root: str, run_date: str) -> DataFrame:
    """Workbook lines and manual labels -> slot KPIs, catalogue matching, rankings, basket mixes, label diagnostics, shares of
    prepared food and anchor co-purchases; returns their manifest.

    Reports of a bounded size are CSV files; results by product or receipt are Parquet tables.
    """
    spark = invoice.sparkSession
    legacy = store(pipelines.legacy_lines(invoice, schedules))
    matched = pipelines.catalog_matches(invoice, menu, schedules)
    fc_lines = store(joins.attach_catalog_match(legacy, matched))
    labelled = store(joins.attach_labels(legacy, label_map))
    shares = store(bk.fc_share_per_receipt(fc_lines, receipt="id_paragonu"))
    ranking = rankings.fc_product_ranking(fc_lines)
    reports = {
        "slot_kpis_legacy": bk.legacy_slot_kpis(legacy, receipt="id_paragonu"),
        "fc_slot_kpis": bk.legacy_slot_kpis(fc_lines.where(F.col("is_fc")), receipt="id_paragonu"),
        "match_summary": audit.match_summary(matched),
        "fc_sales_by_slot": bk.fc_sales_by_slot(fc_lines, receipt="id_paragonu"),
        "fc_basket_mix": bk.fc_basket_mix(fc_lines, receipt="id_paragonu"),
        "fc_basket_type_mix": bk.fc_basket_type_mix(labelled, receipt="id_paragonu"),
        "fc_product_slot_share": bk.fc_product_slot_share(fc_lines),
        "top_products_per_slot": rankings.top_products_per_slot(rankings.slot_product_sales(legacy), "value", presets.TOP_SLOT_PRODUCTS),
        "fast_movers": rankings.fast_movers(ranking),
        "slow_movers": rankings.slow_movers(ranking),
        "anchor_copurchases": copurchase.anchor_copurchases(fc_lines, receipt="id_paragonu"),
        "any_anchor_copurchases": copurchase.any_anchor_copurchases(fc_lines, receipt="id_paragonu"),
        "label_diagnostics": audit.label_diagnostics(labelled, label_map),
        "histogram": stats.histogram(shares.where(F.col("only_fc")), "fc_share", 20),
    }
    tables = {"catalog_matches": matched, "fc_product_ranking": ranking, "fc_share_per_receipt": shares}
    folder = f"{out_root}/legacy_{run_date}"
    return _manifest(spark, _write_reports(spark, reports, folder) + _write_tables(spark, tables, folder))


def unify_sales_job(raw: DataFrame, invoice: DataFrame, workbook_files: DataFrame, schedules: DataFrame, out_root: str) -> DataFrame:
    """Bring the receipt lines of all three sources into one typed table, written by local date; returns it as written."""
    lines = pipelines.sales_history(raw, invoice, workbooks.read_receipt_workbooks(workbook_files), schedules)
    path = f"{out_root}/sales_history_{uuid.uuid4().hex[:12]}"
    (lines.withColumn("date", F.col("ts_local").cast("date")).hint("rebalance", "date").write.partitionBy("date").parquet(path))
    return raw.sparkSession.read.schema(lines.schema).parquet(path).select(*lines.columns)
