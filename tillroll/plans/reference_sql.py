"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each statement reads the landed tables as views under their own names. The tests compare the
Spark queries with these statements on the same folder of tables.
"""

from __future__ import annotations

# Rows loaded per landed source file.
ROWS_PER_SOURCE_FILE = """
SELECT source_file, count(*) AS rows
FROM receipt_lines
WHERE source_file IS NOT NULL
GROUP BY source_file
"""

# Rows, distinct receipts, exact repeated lines (over the columns kept for profiling) and
# repeated (receipt, name, price, quantity) items.
DUPLICATE_COUNTS = """
WITH kept AS (
  SELECT receipt_id, data_zakupu, godzina_zakupu, linia_produktowa, nazwa_produktu, qty,
         cena_jednostkowa_brutto, cena_jednostkowa_netto, sklep_id, source_file, loaded_at
  FROM receipt_lines)
SELECT (SELECT count(*) FROM kept) AS rows,
       (SELECT count(DISTINCT receipt_id) FROM kept) AS unique_receipt_ids,
       (SELECT count(*) FROM kept) - (SELECT count(*) FROM (SELECT DISTINCT * FROM kept)) AS exact_duplicate_lines,
       (SELECT count(*) FROM kept) - (SELECT count(*) FROM (
          SELECT DISTINCT receipt_id, nazwa_produktu, cena_jednostkowa_brutto, qty FROM kept)) AS dup_within_receipt
"""

# Barcodes of both tables as plain digit text.
CLEAN_BARCODES = """
WITH raw AS (
  SELECT 'receipt_lines' AS source, ean AS ean_raw FROM receipt_lines
  UNION ALL
  SELECT 'invoice_lines', CAST(CAST(ean AS DECIMAL(20, 0)) AS VARCHAR) FROM invoice_lines)
SELECT source, ean_raw,
       nullif(regexp_replace(regexp_replace(ean_raw, '\\s+', '', 'g'), '\\.0$', ''), '') AS ean
FROM raw
"""

# Raw lines under the clean column names, values unchanged.
CLEAN_COLUMN_NAMES = """
SELECT receipt_id, numer_paragonu AS receipt_number, data_zakupu AS purchase_date,
       godzina_zakupu AS purchase_time, linia_produktowa AS product_line, ean,
       nazwa_produktu AS product_name, qty, cena_jednostkowa_brutto AS unit_price_gross,
       stawka_vat AS vat_rate, cena_jednostkowa_netto AS unit_price_net, rabat AS discount,
       kasjer AS cashier, metoda_platnosci AS payment_method, siec_sklepow, sklep_id, source_file, loaded_at
FROM receipt_lines
"""

# Raw lines without the columns that profiling leaves out.
PROFILED_COLUMNS = """
SELECT receipt_id, data_zakupu, godzina_zakupu, linia_produktowa, nazwa_produktu, qty,
       cena_jednostkowa_brutto, cena_jednostkowa_netto, sklep_id, source_file, loaded_at
FROM receipt_lines
"""

# Share of nulls in each profiled column under its clean name.
NULL_SHARES = """
SELECT * FROM (
  SELECT 'receipt_id' AS "column", avg(CASE WHEN receipt_id IS NULL THEN 1.0 ELSE 0.0 END) AS na_fraction FROM receipt_lines
  UNION ALL SELECT 'purchase_date', avg(CASE WHEN data_zakupu IS NULL THEN 1.0 ELSE 0.0 END) FROM receipt_lines
  UNION ALL SELECT 'purchase_time', avg(CASE WHEN godzina_zakupu IS NULL THEN 1.0 ELSE 0.0 END) FROM receipt_lines
  UNION ALL SELECT 'product_line', avg(CASE WHEN linia_produktowa IS NULL THEN 1.0 ELSE 0.0 END) FROM receipt_lines
  UNION ALL SELECT 'product_name', avg(CASE WHEN nazwa_produktu IS NULL THEN 1.0 ELSE 0.0 END) FROM receipt_lines
  UNION ALL SELECT 'qty', avg(CASE WHEN qty IS NULL THEN 1.0 ELSE 0.0 END) FROM receipt_lines
  UNION ALL SELECT 'unit_price_gross', avg(CASE WHEN cena_jednostkowa_brutto IS NULL THEN 1.0 ELSE 0.0 END) FROM receipt_lines
  UNION ALL SELECT 'unit_price_net', avg(CASE WHEN cena_jednostkowa_netto IS NULL THEN 1.0 ELSE 0.0 END) FROM receipt_lines
  UNION ALL SELECT 'sklep_id', avg(CASE WHEN sklep_id IS NULL THEN 1.0 ELSE 0.0 END) FROM receipt_lines
  UNION ALL SELECT 'source_file', avg(CASE WHEN source_file IS NULL THEN 1.0 ELSE 0.0 END) FROM receipt_lines
  UNION ALL SELECT 'loaded_at', avg(CASE WHEN loaded_at IS NULL THEN 1.0 ELSE 0.0 END) FROM receipt_lines)
ORDER BY na_fraction DESC, "column"
"""

REFERENCE_SQL: dict[str, str] = {
    "normalize_columns": CLEAN_COLUMN_NAMES,
    "drop_unused_columns": PROFILED_COLUMNS,
    "null_fractions": NULL_SHARES,
    "ingest_manifest": ROWS_PER_SOURCE_FILE,
    "duplicate_report": DUPLICATE_COUNTS,
    "normalize_ean": CLEAN_BARCODES,
}
