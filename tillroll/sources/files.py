"""File sources and sinks: CSV receipt exports, bounded report files, the clean fact table and
the landed raw tables.

File listing and moves go through the Hadoop file system of the session, so the same code
works on a local folder, HDFS or an object store.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.operators import clean
from tillroll.sources.records import csv_records

# Null marker in report files, so an empty string and a null stay different.
REPORT_NULL = "\\N"

# CSV values keep their own leading and trailing spaces (the writer trims them by default).
KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


# ---- Hadoop file system helpers ---------------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Data files below ``folder`` (recursively), sorted; names starting with '_' or '.' are skipped."""
    fs, p = _fs(spark, folder)
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith(("_", ".")) or not name.endswith(suffix):
            continue
        out.append(st.getPath().toString())
    return sorted(out)


# ---- CSV receipt exports ----------------------------------------------------------------------

# Charsets the CSV source accepts without the Java charset setting.
BUILTIN_CHARSETS = {"iso-8859-1", "us-ascii", "utf-16", "utf-16be", "utf-16le", "utf-32", "utf-8"}


def allow_charsets(spark: SparkSession, encodings: Sequence[str]) -> None:
    """Let the CSV source use any Java charset (cp1250 and other code pages) when one is needed."""
    if any(e.lower() not in BUILTIN_CHARSETS for e in encodings):
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")


#: A value that is still open where the line ends. It may also fit a few other lines, which then only take the longer way.
OPEN_VALUE = r'(?:^|,)"[^"]*+(?:""[^"]*+)*+$'


def _file_kinds(spark: SparkSession, files: list[str], encodings: Sequence[str]) -> dict[tuple[str, str, bool], list[str]]:
    """Files by encoding, header line and whether values span lines. One scan of the raw lines finds all for every file."""
    lines = spark.read.text(files).select("value", F.col("_metadata.file_path").alias("path"), F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"))
    kinds = lines.groupBy("path").agg(F.min_by(F.hex(F.col("value").cast("binary")), "place").alias("header"),
                                      F.bool_and(F.is_valid_utf8("value")).alias("valid"),
                                      F.bool_or(F.contains("value", F.lit('"')) & F.rlike("value", F.lit(OPEN_VALUE))).alias("spans"))
    out: dict[tuple[str, str, bool], list[str]] = {}
    for row in kinds.toLocalIterator():
        utf8 = row.valid or len(encodings) == 1
        out.setdefault((encodings[0] if utf8 else encodings[1], row.header, row.spans), []).append(row.path)
    return dict(sorted(out.items()))


def read_receipt_files(spark: SparkSession, folder: str, suffix: str = ".csv",
                       encodings: Sequence[str] = ("UTF-8", "cp1250")) -> DataFrame:
    """All headed comma CSV exports below ``folder``, appended, under clean column names.

    Columns are bound by each file's own header (trimmed, lower-cased, aliased), so files with
    columns in another order or with extra or missing columns line up. Files whose bytes are not
    valid UTF-8 are read in the second encoding; encodings must extend ASCII. Files that share a header and an encoding are read
    in one scan. Quoted fields may hold commas, doubled quotes and line breaks. Every file is read by as many tasks as it has
    blocks, those with line breaks in fields too. Every value stays text, and a
    ``source_path`` column tells which file a row came from. A folder without files gives no rows.
    """
    files = list_files(spark, folder, suffix)
    if not files:
        names = ", ".join(f"`{f.name}` string" for f in schemas.RAW_RECEIPT_LINES.fields)
        return clean.normalize_columns(spark.createDataFrame([], names)).withColumn("source_path", F.lit(""))
    allow_charsets(spark, encodings)
    parts = []
    form = {"sep": ",", "escape": '"', "mode": "PERMISSIVE"}
    for (encoding, _, spans), paths in _file_kinds(spark, files, encodings).items():
        reader = spark.read.options(header=True, encoding=encoding, inferSchema=False, multiLine=spans, **form)
        if spans:
            columns = reader.csv(paths[0]).columns       # reads the header only
            kind = ", ".join(f"`{c.replace('`', '``')}` string" for c in columns)
            rows = csv_records(spark, paths, encoding).where(~F.col("first")).select(F.from_csv("record", kind, form).alias("row"), "path")
            rows = rows.select("row.*", F.col("path").alias("source_path"))
        else:
            rows = reader.csv(paths).withColumn("source_path", F.col("_metadata.file_path"))
        parts.append(clean.normalize_columns(rows))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


# ---- bounded reports --------------------------------------------------------------------------

def _csv_ready(df: DataFrame) -> DataFrame:
    """Nested columns become JSON text, since CSV holds only flat values."""
    nested = (T.ArrayType, T.MapType, T.StructType)
    return df.select(*[F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, nested) else F.col(f.name)
                       for f in df.schema.fields])


def write_report(df: DataFrame, path: str) -> tuple[str, int]:
    """Write a report as exactly one headed CSV file at ``path``; returns path and rows.

    Nulls are written as ``\\N`` and empty strings as ``""``, so both read back as they were.
    Rows keep their order and are counted while they are written. The file is written into a fresh
    folder beside the target and moved into place, so a failed write leaves no partial file.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(path)
    parts = f"{path}.parts-{uuid.uuid4().hex[:12]}"
    written = Observation()
    (_csv_ready(df).observe(written, F.count(F.lit(1)).alias("rows")).coalesce(1).write.option("header", True).option("escape", '"')
     .option("nullValue", REPORT_NULL).options(**KEEP_SPACES)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(parts))
    csv_files = list_files(spark, parts, ".csv")
    fs, target = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    if csv_files:
        fs.rename(jvm.org.apache.hadoop.fs.Path(csv_files[0]), target)
    else:
        fs.create(target).close()
    fs.delete(jvm.org.apache.hadoop.fs.Path(parts), True)
    return path, written.get["rows"]


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report file written by :func:`write_report` back with its declared types."""
    flat = T.StructType([T.StructField(f.name, T.StringType()) if isinstance(
        f.dataType, (T.ArrayType, T.MapType, T.StructType)) else f for f in schema.fields])
    df = (spark.read.option("header", True).option("escape", '"')
          .option("nullValue", REPORT_NULL).options(**KEEP_SPACES)
          .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
          .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").schema(flat).csv(path))
    return df.select(*[F.from_json(F.col(f.name), f.dataType).alias(f.name)
                       if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) else F.col(f.name)
                       for f in schema.fields])


# ---- the clean fact table ---------------------------------------------------------------------

def clean_table_folders(root: str, name: str) -> list[tuple[str, str]]:
    """(format, folder) of the clean table called ``name``: a run date or "latest"."""
    return [("parquet", f"{root}/clean_lines_{name}.parquet"), ("csv", f"{root}/clean_lines_{name}.csv.gz")]


def versions(spark: SparkSession, folder: str) -> list[tuple[int, bool]]:
    """(number, whether its write was completed) of each version below a table's folder."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return [(int(n[1:]), path_exists(spark, f"{folder}/{n}/_SUCCESS")) for n in names if n[:1] == "v" and n[1:].isdigit()]


def _newest(spark: SparkSession, root: str, name: str) -> tuple[str, str] | None:
    """(format, path) of the newest completed version of a table; Parquet wins a tie."""
    done = [(number, fmt == "parquet", fmt, f"{folder}/v{number}") for fmt, folder in clean_table_folders(root, name)
            for number, complete in versions(spark, folder) if complete]
    return max(done)[2:] if done else None


def _write_parquet(df: DataFrame, path: str) -> None:
    # few files for each date, and several tasks for a date of much data
    df.hint("rebalance", "date").write.mode("errorifexists").partitionBy("date").parquet(path)


def _write_gzip_csv(df: DataFrame, path: str) -> None:
    (df.hint("rebalance", "date").write.mode("errorifexists").partitionBy("date").option("header", True).option("compression", "gzip")
     .option("nullValue", REPORT_NULL).options(**KEEP_SPACES)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path))


def _write_version(df: DataFrame, root: str, name: str) -> str:
    """Write the next version of a table: Parquet, or gzip CSV if the Parquet writer fails."""
    spark = df.sparkSession
    folders = clean_table_folders(root, name)
    number = 1 + max([0, *(n for _, folder in folders for n, _ in versions(spark, folder))])
    (_, parquet), (_, csv) = folders
    try:
        _write_parquet(df, f"{parquet}/v{number}")
        return f"{parquet}/v{number}"
    except Exception:
        # a fault of the data rather than of the writer is raised again here
        _write_gzip_csv(df, f"{csv}/v{number}")
        return f"{csv}/v{number}"


def write_clean_table(df: DataFrame, root: str, run_date: str) -> list[str]:
    """Write the fact table partitioned by local date, plus a latest copy; returns both paths.

    Each run adds a new version of the dated and of the latest table, so running a date again
    replaces what readers see without touching earlier files. The latest copy is read from the
    dated table rather than computed again.
    """
    dated = _write_version(df, root, run_date)
    fmt = "csv" if ".csv.gz/" in dated else "parquet"
    return [dated, _write_version(_load(df.sparkSession, fmt, dated), root, "latest")]


def _load(spark: SparkSession, fmt: str, path: str) -> DataFrame:
    if fmt == "parquet":
        df = spark.read.parquet(path)
    else:
        df = (spark.read.option("header", True).option("nullValue", REPORT_NULL).options(**KEEP_SPACES)
              .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
              .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
              .schema(schemas.CLEAN_LINES).csv(path))
    return restore_clean_types(df)


def restore_clean_types(df: DataFrame) -> DataFrame:
    """Fact columns in the declared order and types (partition discovery reads date back as text)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.CLEAN_LINES.fields
                       if f.name in df.columns])


def read_clean_table(spark: SparkSession, root: str, run_date: str) -> DataFrame:
    """The newest completed clean table of ``run_date``, or else the latest one, with its types restored."""
    found = _newest(spark, root, run_date) or _newest(spark, root, "latest")
    if not found:
        raise FileNotFoundError(f"no clean table below {root} for {run_date}")
    return _load(spark, *found)


# ---- landed raw tables ------------------------------------------------------------------------

def typed_raw_lines(raw: DataFrame) -> DataFrame:
    """Raw lines under the declared raw schema: text columns as text, ids as bigint."""
    cols = {c.lower(): c for c in raw.columns}
    return raw.select(*[(F.col(cols[f.name]) if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name)
                        for f in schemas.RAW_RECEIPT_LINES.fields])


def land_tables(raw: DataFrame, menu: DataFrame, root: str) -> tuple[DataFrame, int]:
    """Land raw receipt lines and the menu as typed tables under ``root``, creating each if absent.

    Menu rows with a null menu_category, menu_item or fc_type are rejected; their count is
    returned with the landed menu read back. Lines land unchanged, repeats kept.
    """
    spark = raw.sparkSession
    lines_path, menu_path = f"{root}/receipt_lines", f"{root}/menu_items"
    if not path_exists(spark, lines_path):
        typed_raw_lines(raw).write.mode("ignore").parquet(lines_path)
    complete = F.col("menu_category").isNotNull() & F.col("menu_item").isNotNull() & F.col("fc_type").isNotNull()
    typed = menu.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.MENU.fields])
    rejected = typed.where(~complete).count()
    if not path_exists(spark, menu_path):
        typed.where(complete).write.mode("ignore").parquet(menu_path)
    return spark.read.schema(schemas.MENU).parquet(menu_path), rejected
